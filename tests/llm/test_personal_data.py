import random
import re
import warnings

from wallscope.llm import personal_data
from wallscope.llm.personal_data import find_personal_data, pattern_spans, respelled, tagged_spans, train


def made_up_text(rng):
    """Words around one made-up address or number, and its span."""
    number = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    value = rng.choice([f"{rng.choice('abcdef')}{rng.choice('xyz')}n.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com", number])
    words = lambda: " ".join("".join(rng.choice("aeioutrns") for _ in range(rng.randint(2, 8))) for _ in range(12))
    return f"{words()} {value} {words()}"


def test_patterns():
    """Made-up data; the second card number has a wrong check digit."""
    text = "é a.b@c-d.org, 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111111111111112 +1 (212) 555-0100. x@y @z.com"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.25"), ("phone", "+1 (212) 555-0100")]
    assert [(k, a) for k, a, _ in pattern_spans("4111 1111 1111 1111, b@c.d%e@f.g")] == [("card", 0), ("email", 21), ("email", 26)]
    assert pattern_spans("") == [] and pattern_spans("1" * 100_000) == []


def test_tagged_spans_give_way_to_exact_ones():
    base = [("card", 5, 40), ("phone", 8, 20), ("ip", 50, 57)]
    tagged = [("email", 0, 5), ("phone", 30, 41), ("phone", 40, 50), ("email", 56, 60), ("email", 57, 60)]
    assert personal_data._with_tagged(base, tagged) == [tagged[0], base[0], base[1], tagged[2], base[2], tagged[4]]
    assert personal_data._with_tagged([], tagged) == tagged


def test_tagger_finds_respelled_data():
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(300)]
    model = train([(t, pattern_spans(t)) for t in texts[:200]])
    found = 0
    for text in texts[200:]:
        (kind, start, end), = pattern_spans(text)
        value = respelled(rng, kind, text[start:end])
        found += (kind, start, start + len(value)) in tagged_spans(model, [text[:start] + value + text[end:]])[0]
    assert found >= 80


def test_long_respelled_addresses_are_found_whole():
    """Made-up addresses, longer than the context of their signs."""
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(200)]
    model = train([(t, pattern_spans(t)) for t in texts])
    values = ["fxn.12 [at] mail3 [dot] example [dot] com", "bartholomew.featherstonehaugh.7 (at) mail3.example.com",
              "ayn.4 (at) mail3 (dot) department (dot) university (dot) example (dot) com"]
    for value in values:
        text = f"tone arise {value} sort nation"
        assert any(a <= 11 and b >= 11 + len(value) for a, b in personal_data._regions(text))
        assert ("email", 11, 11 + len(value)) in tagged_spans(model, [text])[0], value


def made_up_value(rng, kind):
    digits = lambda n, of="0123456789": "".join(rng.choice(of) for _ in range(n))
    if kind == "email":
        return f"{rng.choice('abcdef')}{rng.choice('xyz')}n.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.{rng.choice(['com', 'org'])}"
    return f"+{rng.randint(1, 99)} ({rng.randint(200, 999)}) 555-{digits(4)}" if kind == "phone" else digits(40, "0123456789abcdef")


def test_twenty_examples_of_a_kind_are_enough():
    """Made-up data in either case is found where people hide it; dates, versions, amounts and book numbers are left alone."""
    rng = random.Random(20)
    words = lambda: " ".join("".join(rng.choice("aeioutrns") for _ in range(rng.randint(2, 8))) for _ in range(12))

    def text_with(kind, value, upper=False):
        before = f"{words()} " + (rng.choice(['token = "', "Token: ", "token='"]) if kind == "secret" else "")
        text = f"{before}{value} {words()}"
        return text.upper() if upper else text, (kind, len(before), len(before) + len(value))

    kinds = ("email", "phone", "secret")
    model = train([(t, [span]) for k in kinds for t, span in (text_with(k, made_up_value(rng, k)) for _ in range(20))])
    for kind in kinds:
        for upper in (False, True):
            hidden = [text_with(kind, respelled(rng, kind, made_up_value(rng, kind)), upper) for _ in range(100)]
            assert sum(span in tagged_spans(model, [t])[0] for t, span in hidden) >= 90, (kind, upper)
    harmless = [f"{words()} {personal_data.near_miss(rng)} {words()}" for _ in range(500)]
    assert sum(map(bool, tagged_spans(model, harmless))) <= 5


def test_long_number_is_no_ip_address():
    assert not personal_data._borne_out("ip", "1234567890.1.2.3") and personal_data._borne_out("ip", "10.1.2.3")


def test_patterns_equal_their_definition():
    """Random texts from the characters that matter, against the patterns tried plainly."""
    rng = random.Random(8)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    only = lambda v: re.sub("[^0-9]", "", v)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(only(v)) <= 19 and luhn(only(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(only(v)) <= 15),
    }
    for _ in range(4000):
        text = "".join(rng.choice(["1", "2", "05", "4" * 7, ".", ".", "@", "+", "-", " ", "(", "a", "é"]) for _ in range(rng.randint(1, 30)))
        want = [(k, *m.span()) for k, (p, ok) in checks.items() for m in re.finditer(p, text) if ok(m.group())]
        assert pattern_spans(text) == sorted(want, key=lambda s: (s[1], list(checks).index(s[0]))), text


def test_rare_kinds_are_learnt(spark, monkeypatch):
    """Made-up texts: years everywhere, one phone number."""
    monkeypatch.setattr(personal_data, "train", lambda labelled: labelled)
    texts = [f"in {1000 + i} mail a{i}@b.cc" for i in range(500)] + ["call +1 (212) 555-0100"]
    learnt = personal_data.train_from(spark.createDataFrame([(t,) for t in texts], "text string"), sample=5)
    assert sorted(k for _, spans in learnt for k, *_ in spans) == ["email"] * 5 + ["phone"]


def test_learnt_secrets_are_returned_beside_exact_finds(spark):
    """Made-up documents, from learning to the spans that users get."""
    rng = random.Random(5)
    text = lambda: f"sort {made_up_value(rng, 'email')} tone token = \"{made_up_value(rng, 'secret')}\" nation"
    docs = spark.createDataFrame([(text(),) for _ in range(60)], "text string")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        found = find_personal_data(docs, personal_data.train_from(docs)).collect()
    assert all([s.kind for s in r.base_spans] == ["email"] for r in found)
    assert sum([s.kind for s in r.spans] == ["email", "secret"] for r in found) >= 54


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "mail a@b.cc", None), (3, "mail a@b.cc", None), (4, "no data " * 20_000, "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), None)
    assert sorted((r.doc_id, len(r.base_spans), len(r.spans)) for r in got.collect()) == [(1, 0, 0), (2, 0, 0), (3, 1, 1), (3, 1, 1), (4, 0, 0)]
    assert personal_data.train_from(got.where("false")) is None
