import tracemalloc

import numpy as np
import pyarrow as pa

from wallscope.llm.words import BLOCK, find_words, joined_texts


def peak_bytes(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_stays_near_the_size_of_the_texts():
    texts = pa.array(["some words of a text " * 50_000] * 4)
    words = find_words(texts)
    kept = np.arange(len(words.starts)) % 3 > 0
    assert peak_bytes(lambda: [words.hashes(seed) for seed in (11, 12)]) < 12 * texts.nbytes
    assert peak_bytes(lambda: joined_texts(words, kept)) < 12 * texts.nbytes


def test_equal_words_hash_alike_in_every_block():
    long = "é" * BLOCK
    text = " ".join(["one", "two", long, "three"] + ["one", "two"] * BLOCK + [long, "three"])
    one, two, first, three, *rest, last, end = find_words(pa.array([text, None, "two"])).hashes().tolist()[:-1]
    assert len({one, two, first, three}) == 4 and (first, three) == (last, end)
    assert rest == [one, two] * BLOCK
    assert find_words(pa.array([None, "two"])).hashes().tolist() == [two]


def test_joined_texts_keep_only_marked_words():
    words = find_words(pa.array(["a  bé\tc", "d", None, " ", "e f\n"]))
    kept = np.array([True, False, True, True, False, True])
    assert joined_texts(words, kept).to_pylist() == ["a c", "d", "", "", "f"]
    assert joined_texts(words, ~kept).to_pylist() == ["bé", "", "", "", "e"]
