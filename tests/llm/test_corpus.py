import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.llm.support import generate_random_words
from tests.support import collect_as_dict
from touchline.llm import corpus


def test_word_hashes_are_consistent_and_do_not_collide():
    texts = [
        "abcdefgh abcdefghi abcdefgh\0 a",
        "",
        " \v",
        "abcdefghi é\ta \0a\u00a0abcdefghijklmnopq abcdefgh",
    ]
    texts.append(
        "1111111122222222 2222222211111111 000000001111111122222222 000000002222222211111111"
    )
    hashes, lengths = corpus.hash_words(pa.array(texts))

    words = [word for text in texts for word in re.findall(corpus.WORD_PATTERN, text)]
    assert lengths.tolist() == [4, 0, 0, 5, 4]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_hashes_two_megabyte_words_quickly():
    start_time = time.process_time()
    hashes, _ = corpus.hash_words(pa.array(["x" * 2_000_000, "x" * 1_999_999 + "y"]))

    assert hashes[0] != hashes[1] and time.process_time() - start_time < 1


@pytest.mark.parametrize("pattern", [corpus.WORD_PATTERN, corpus.TERM_PATTERN])
def test_split_words_matches_regex_tokenization(pattern):
    texts = ["skipped", "".join(map(chr, range(300))), None, "", " a_b-c\u2003d 𝐁 "]
    words, lengths = corpus.split_words(pa.array(texts)[1:], pattern)

    expected = [re.findall(pattern, text or "") for text in texts[1:]]
    assert (words.to_pylist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(("n_blocks", "n_hops"), [(16, 2), (64, 3)])
def test_feature_counts_are_exact_with_bounded_fan_out(
    spark, monkeypatch, n_blocks, n_hops
):
    monkeypatch.setattr(corpus, "FAN_OUT", 4)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    message_dfs = []
    original_apply_in_arrow = GroupedData.applyInArrow
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *args: message_dfs.append(original_apply_in_arrow(*args))
        or message_dfs[-1],
    )

    def extract_features(texts):
        hashes, lengths = corpus.hash_words(texts)
        return corpus.expand_run_lengths(lengths)[0], hashes

    def sum_feature_counts(block, row_indices, hashes, counts):
        return pa.table(
            {
                "text": block["text"],
                "total": np.bincount(row_indices, counts, len(block)),
            }
        )

    rng = random.Random(0)
    texts = [
        " ".join(
            ["common", *generate_random_words(rng, 100, vocabulary=400 * n_blocks)]
        )
        for _ in range(8 * n_blocks)
    ]
    texts_df = spark.createDataFrame(zip(texts + texts[:9]), "text string").withColumn(
        "digest", F.unhex(F.md5("text"))
    )
    size_bytes = n_blocks * corpus.BLOCK_BYTES
    totals_df = corpus.map_with_feature_counts(
        texts_df,
        size_bytes,
        extract_features,
        sum_feature_counts,
        "text string, total double",
    )

    counts = Counter(word for text in texts for word in text.split())
    assert collect_as_dict(totals_df, "text", "total") == {
        text: sum(counts[word] for word in text.split()) for text in texts
    }
    assert len(message_dfs) == n_hops + 1
    assert all(df.count() <= 4 * n_blocks for df in message_dfs)
