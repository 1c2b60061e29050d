"""The command line writes new tables and refuses to overwrite them."""

import os
import tempfile

import pytest

from tests.conftest import duck_for
from wallscope.__main__ import main
from wallscope.functions.ids import sql_parse_id
from wallscope.session import DEFAULTS


@pytest.fixture(autouse=True)
def restore_settings(spark):
    """The command line tunes the session it runs in; give the shared test session its settings back."""
    keys = list(DEFAULTS) + ["spark.sql.shuffle.partitions"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_run_writes_a_new_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "posts_per_author")
    assert main(["run", "posts_per_author", "--data", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == duck_for(folder).execute(
        "SELECT count(DISTINCT coalesce(from_id, -999999999)) FROM wall_posts"
    ).fetchall()[0][0]
    with pytest.raises(Exception):
        main(["run", "posts_per_author", "--data", folder, "--out", out])


def test_quarantine_outputs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "subs")
    main(["run", "group_subs_normalized", "--data", folder, "--out", out])
    bad = spark.read.parquet(f"{out}/quarantine")
    want = duck_for(folder).execute(
        f"""SELECT count(*) FROM group_subs WHERE NOT coalesce({sql_parse_id('"user"')} > 0
            AND {sql_parse_id('"group"')} IS NOT NULL AND {sql_parse_id('"group"')} <> 0, false)"""
    ).fetchall()[0][0]
    assert bad.count() == want > 0
    typed = spark.read.parquet(f"{out}/typed")
    assert typed.agg({"rows": "sum"}).first()[0] + want == duck_for(folder).execute(
        "SELECT count(*) FROM group_subs"
    ).fetchall()[0][0]

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "edges")
    main(["run", "contact_edges_normalized", "--data", folder, "--out", out])
    typed = spark.read.parquet(f"{out}/typed")
    bad = spark.read.parquet(f"{out}/quarantine")
    total = duck_for(folder).execute(
        "SELECT (SELECT count(*) FROM friends) + (SELECT count(*) FROM followers)"
    ).fetchall()[0][0]
    assert typed.agg({"copies": "sum"}).first()[0] + bad.count() == total
    assert bad.where("relation NOT IN ('friend', 'follower')").count() == 0


def test_all_writes_a_subset_then_resumes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "features")
    assert main(["all", "--data", folder, "--out", out, "--only", "posts_per_author", "--parallel", "2"]) == 0
    assert sorted(os.listdir(out)) == ["_manifest", "posts_per_author"]
    assert main(["all", "--data", folder, "--out", out, "--only", "posts_per_author", "user_network_counts"]) == 0
    # The complete table is kept, not written again.
    assert len(os.listdir(os.path.join(out, "posts_per_author"))) == 1
    assert sorted(d for d in os.listdir(out) if not d.startswith("_")) == ["posts_per_author", "user_network_counts"]


def test_lexicon_from_csv_files(spark, tmp_path):
    for name, text in (("pos", "\U0001F600\n\u2764\n"), ("neg", "\U0001F620\nab\n")):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    table = str(tmp_path / "emoji_lexicon.parquet")
    assert main(["lexicon", f"pos={tmp_path}/pos.csv", f"neg={tmp_path}/neg.csv", "--out", table]) == 0
    checked = str(tmp_path / "checked")
    assert main(["run", "emoji_lexicon_checked", "--data", str(tmp_path), "--out", checked]) == 0
    assert [r.emoji for r in spark.read.parquet(f"{checked}/quarantine").collect()] == ["ab"]
    assert sorted((r.emoji, r.sentiment) for r in spark.read.parquet(f"{checked}/typed").collect()) == [
        ("\u2764", "pos"), ("\U0001F600", "pos"), ("\U0001F620", "neg")]
