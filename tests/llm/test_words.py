import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtarn.llm.columns import prefix_scan, word_count
from gridtarn.llm.ranks import shuffle_hash, with_exclusive_prefix_sum
from gridtarn.llm.shingles import ShingleSets
from gridtarn.llm.words import Words, text_chunks
from tests.llm.samples import words_of
from tests.support import frame

TEXTS = st.lists(
    st.text("abAÉé \t\n\x0b\x0c\r\x00\x1c\xa0\u2003", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    shingles = ShingleSets.of(pa.array(texts, pa.string()), width)
    hashed = [
        set(shingles.tokens[start:end])
        for start, end in zip(shingles.offsets, shingles.offsets[1:])
    ]
    unhashed = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    assert shingles.sizes.tolist() == list(map(len, unhashed))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_word_hashes_depend_on_every_byte_but_not_on_adjacent_words():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(19)
        for char in "b\0"
        for suffix_len in range(19)
    ]
    hashes = Words.of(pa.array(words)).vocabulary_hashes()
    assert len(set(hashes)) == len(words)
    assert (Words.of(pa.array(words[::-1])).vocabulary_hashes()[::-1] == hashes).all()


def test_text_chunks_apply_byte_limit_without_splitting_long_texts():
    batch = pa.record_batch({"text": ["aaaa", "bbbb", "c" * 50, "", "dd"]})
    assert [len(chunk) for chunk in text_chunks([batch, batch[:0]], limit=8)] == [
        2,
        1,
        2,
    ]


def test_word_count_and_prefix_scan(spark):
    df = frame(
        spark,
        "text string, n array<int>",
        [(None, []), (" a\xa0b\tc ", [4]), ("", [1, 2, 3, 4, 5])],
    )
    actual = df.select(
        word_count("text"), prefix_scan(F.col("n"), lambda acc, x: acc + x)
    ).collect()
    assert list(map(tuple, actual)) == [(0, []), (2, [4]), (0, [1, 3, 6, 10, 15])]


def test_prefix_sum_is_independent_of_shuffle_partition_count(spark, configure):
    df = spark.range(300).select(
        (F.col("id") % 7 == 0).alias("key"), shuffle_hash("id").alias("lot"), "id"
    )
    for num_partitions in (1, 13):
        configure("spark.sql.shuffle.partitions", num_partitions)
        actual = (
            with_exclusive_prefix_sum(df, "before", F.col("id"), "key", ["lot"])
            .orderBy("lot")
            .collect()
        )
        for group in (
            [row for row in actual if row.key == key] for key in (False, True)
        ):
            assert [row.before + row.id for row in group] == np.cumsum(
                [row.id for row in group]
            ).tolist()
