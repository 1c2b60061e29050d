"""SimHash fingerprints of documents from Spark's own functions, and a search for all that differ in few bits.

A text's terms are its pairs of neighbouring words. Each occurrence of a term
votes on the 64 bits of the fingerprint, for or against, as the bits of the
term's hash say; so a term weighs as much as it is frequent. Texts that share
most terms get fingerprints that agree in most bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: What parts words.
SPACE = " \t\n\v\f\r"


def fingerprint_texts(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``(*key, fingerprint)``: the SimHash (long) of each text, one row for each ``key``.

    Letters count in lower case, words are parted by ASCII white space, and the
    last word is a term of its own. A null text is an empty one; all texts
    without words have the same fingerprint. The texts of rows with equal keys
    vote together, so repeated rows change nothing. A text's terms are counted
    where it lies, whatever its length; only 64 sums for each text move.
    """
    words = texts.select(*key, F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(SPACE)), f"[{SPACE}]+").alias("words"))
    terms = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))
    hashes = words.select(*key, F.explode(terms).alias("h"))
    votes = [F.sum(F.shiftright("h", i).bitwiseAND(1) * 2 - 1).alias(f"v{i}") for i in range(BITS)]
    bits = [F.when(F.col(f"v{i}") > 0, F.lit(_signed(1 << i))).otherwise(0) for i in range(BITS)]
    return hashes.groupBy(*key).agg(*votes).select(*key, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal): the cosine of the angle that the differing bits of two fingerprints suggest."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.pi() / BITS))


def block_masks(radius: int, blocks: int) -> list[int]:
    """Bit masks, one for each way to choose ``blocks - radius`` of the fingerprint's blocks.

    ``radius`` differing bits touch as many blocks at most, so two fingerprints
    within the radius agree under at least one mask.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(block, blocks - radius)]


def find_near(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All rows of ``index`` within ``radius`` bits of each row of ``queries``.

    ``queries`` has the column ``query`` and ``index`` the column
    ``fingerprint`` (both long); the result has the columns of both. Give
    distinct fingerprints, so that copies of a text are compared once. Each of
    the block tables holds every fingerprint under the bits of its blocks, as
    if permuted so that these come first. A pair that meets in several tables
    is returned from the first. More blocks make shorter lists to compare, but
    more tables. Null matches nothing.
    """
    masks = block_masks(radius, blocks)

    def tables(fp: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col(fp).bitwiseAND(F.lit(m)).alias("prefix")) for i, m in enumerate(masks)])).alias("t")

    asked = queries.select(*queries.columns, tables("query")).select(*queries.columns, "t.*")
    held = index.select(*index.columns, tables("fingerprint")).select(*index.columns, "t.*")
    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])
    near = asked.join(held, ["table", "prefix"]).where((F.bit_count(differing) <= radius) & (first == F.col("table")))
    return near.select(*queries.columns, *index.columns)


def _signed(bits: int) -> int:
    """64 bits as the long that holds them."""
    return bits - 2**64 if bits >= 2**63 else bits
