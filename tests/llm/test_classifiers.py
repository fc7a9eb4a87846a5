"""Tests for language identification and toxicity scoring. The sentences and insults are synthetic."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_random_words
from tests.support import assert_same_rows, collect_as_dict
from touchline.llm import language, toxicity
from touchline.llm.corpus import splitmix64

SENTENCES = {
    "en": "the children were playing in the garden while their mother was reading the newspaper",
    "de": "die kinder spielten im garten während ihre mutter die zeitung gelesen hat",
    "ru": "дети играли в саду пока их мать читала газету",
}


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = language.identify_languages(spark, sample_dir).checkpoint()
    held_out_df = predictions_df.filter(F.col("held_out")).join(documents_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )

    corrupted_label = F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    mislabelled_df = documents_df.join(predictions_df, "doc_id").withColumn(
        "lang", corrupted_label
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(language.identify_languages(spark, str(tmp_path)), predictions_df)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    examples = [(0, text, lang) for lang, text in SENTENCES.items()]
    examples += [(1, None, "fr"), (2, "12", "es"), (3, "x", None)]
    prototypes = language.learn_prototypes(
        create_documents_df(spark, examples, ", lang string")
    )
    assert prototypes.languages == ["de", "en", "ru"]

    rows = [
        (1, "THE MOTHER"),
        (2, "мать в саду"),
        (3, "12 + 3 ½ …"),
        (4, "the " + "0" * 1_500_000 + SENTENCES["de"]),
    ]
    predictions_df = language.predict_language(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), prototypes
    )
    actual = predictions_df.select("doc_id", "lang_pred", "score").collect()
    assert len(actual) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in actual
    )
    expected = {
        1: "en",
        2: "ru",
        3: "und",
        4: "de",
        9001: "und",
        9002: "und",
        9003: "und",
    }
    assert {
        row.doc_id: row.lang_pred for row in actual if row.doc_id in expected
    } == expected


def test_unlabelled_corpus_is_undetermined_and_drops_only_texts_without_letters(spark):
    documents_df = create_documents_df(
        spark, [(1, "words", None), (2, "123", None)], ", lang string"
    )

    predictions_df = language.predict_language(
        documents_df, language.learn_prototypes(documents_df)
    )
    assert collect_as_dict(predictions_df, "doc_id", "lang_pred", "score") == {
        1: ("und", 0.0),
        2: ("und", 0.0),
    }
    assert collect_as_dict(
        language.filter_identified_documents(documents_df), "doc_id", "text"
    ) == {1: "words"}


def test_profile_is_weighted_trigram_sum_regardless_of_chunking(monkeypatch):
    monkeypatch.setattr(language, "PIECE_CHARS", 7)
    monkeypatch.setattr(language, "BLOCK_TRIGRAMS", 5)
    padded = f" {SENTENCES['de']} "
    counts = Counter(
        padded[i - 1 : i + 2] for i in range(len(padded)) if padded[i] != " "
    )

    def encode_trigram(trigram):
        return language._bind_trigrams(
            np.array([ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])])
        )[0]

    expected = sum(
        round(4 * count**0.5) / 4 * encode_trigram(trigram)
        for trigram, count in counts.items()
    )
    assert (
        language._bundle_profiles([language._count_trigrams(SENTENCES["de"])])[0]
        == expected
    ).all()
    assert (
        abs(encode_trigram("abc") @ encode_trigram("cba")) < 0.1 * language.DIMENSIONS
    )


def test_language_scores_match_reference_cosine_similarity(spark):
    def encode_letter(letter):
        seeds = ord(letter) * 32 + np.arange(32, dtype=np.uint64)
        return np.where(np.unpackbits(splitmix64(seeds).view(np.uint8)), -1, 1)

    def build_normalized_profile(texts):
        padded = "".join(
            char if char.isalpha() else " " for char in f" {' '.join(texts).lower()} "
        )
        counts = Counter(
            padded[i - 1 : i + 2] for i in range(len(padded)) if padded[i] != " "
        )
        profile = 0
        for trigram, count in counts.items():
            first, second, third = map(encode_letter, trigram)
            profile += (
                round(4 * count**0.5)
                / 4
                * np.roll(first, 128)
                * np.roll(second, 64)
                * third
            )
        return profile / np.linalg.norm(profile)

    examples = [(text, lang) for lang, text in SENTENCES.items()] + 2 * [
        ("der Garten, 3x", "de")
    ]
    # Add the same text under a second label to force a tie.
    examples.append((SENTENCES["en"], "eng"))
    expected = {}
    for text in [
        "Mutter im Garten",
        "the newspaper",
        "газету kinder",
        *SENTENCES.values(),
    ]:
        similarities = {
            lang: build_normalized_profile([text])
            @ build_normalized_profile(
                [example for example, label in examples if label == lang]
            )
            for lang in ("de", "en", "eng", "ru")
        }
        expected[text] = max(similarities, key=similarities.get), pytest.approx(
            max(similarities.values())
        )

    prototypes = language.learn_prototypes(
        spark.createDataFrame(examples, "text string, lang string")
    )
    predictions_df = language.predict_language(
        create_documents_df(spark, enumerate(expected)), prototypes
    )
    assert collect_as_dict(predictions_df, "text", "lang_pred", "score") == expected


def test_filter_drops_gibberish_and_unknown_scripts_but_keeps_real_text(
    spark, sample_dir
):
    rng = random.Random(0)
    real_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.lit("real")
    )
    alphabets = {
        "latin": string.ascii_lowercase,
        "cyrillic": "абвгдежзиклмнопрстуфх",
        "greek": "αβγδεζηθικλμνξοπρστυ",
    }
    # Synthetic noise, some of it mislabelled as a real language.
    noise_rows = [
        (
            -i,
            " ".join(
                "".join(rng.choices(letters, k=rng.randint(2, 9)))
                for _ in range(n_words)
            ),
            label,
            script,
        )
        for script, letters in alphabets.items()
        for i in range(100)
        for n_words, label in [
            (rng.choice([3, 10, 50, 400]), rng.choice([None, None, None, "en"]))
        ]
    ]
    documents_df = spark.createDataFrame(
        noise_rows, "doc_id long, text string, lang string, kind string"
    ).union(real_df)

    retained_counts = Counter(
        row.kind
        for row in language.filter_identified_documents(documents_df)
        .select("kind")
        .collect()
    )
    assert retained_counts["real"] >= 0.99 * real_df.count() and all(
        retained_counts[script] <= 5 for script in alphabets
    )


def test_empty_input_returns_no_language_predictions(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")

    assert language.identify_languages(spark, str(tmp_path)).collect() == []


def test_toxicity_score_is_softmax_of_averaged_embeddings(spark):
    def iter_ngram_buckets(word):
        padded = f"<{word.lower().strip(string.punctuation)}>"
        for ngram in (
            padded[i : i + size]
            for size in range(3, 7)
            for i in range(len(padded) - size + 1)
        ):
            ngram_hash = 0
            for char in ngram:
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
                )
            yield ngram_hash >> 10

    rng = np.random.default_rng(0)
    rows = [(1, "You, Blockhead! a\tblockhead"), (2, "(...) x"), *EDGE_CASE_ROWS]
    words_by_text = {
        text: [word.decode() for word in (text or "").encode().split()]
        for _, text in rows
    }
    known_buckets = sorted(
        {
            bucket
            for words in words_by_text.values()
            for word in words
            for bucket in iter_ngram_buckets(word)
        }
    )[::2]
    model = toxicity.SubwordModel(
        np.array(known_buckets),
        *(rng.normal(size=size) for size in [(len(known_buckets), 8), (8, 2), 2]),
    )
    embeddings = dict(zip(known_buckets, model.vectors))

    for row in toxicity.predict_toxicity(
        create_documents_df(spark, rows), model
    ).collect():
        embedding_sum = sum(
            (
                embeddings.get(bucket, 0)
                for word in words_by_text[row.text]
                for bucket in iter_ngram_buckets(word)
            ),
            np.zeros(8),
        )
        exp_logits = np.exp(
            embedding_sum
            / (len(words_by_text[row.text]) + toxicity.PADDING_WORDS)
            @ model.weights
            + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-5)


def test_training_converges_to_stationary_point(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 3000)
    rng = np.random.default_rng(0)
    features = rng.random((60, 5))
    labels = rng.random(60) < features[:, 0]
    training_table = pa.table(
        {"toxic": labels, "columns": [list(range(5))] * 60, "shares": list(features)}
    )
    model = toxicity._fit(training_table, np.arange(5), np.ones(5))

    def compute_loss():
        logits = features @ model.vectors @ model.weights + model.bias
        cross_entropy = sum(
            math.log(np.exp(row).sum()) - row[int(label)]
            for row, label in zip(logits, labels)
        )
        return cross_entropy + toxicity.WEIGHT_DECAY / 2 * (
            (model.vectors**2).sum() + (model.weights**2).sum()
        )

    baseline_loss = compute_loss()
    for params in (model.vectors, model.weights, model.bias):
        for index in np.ndindex(params.shape):
            params[index] += 1e-7
            assert abs(compute_loss() - baseline_loss) / 1e-7 < 0.01
            params[index] -= 1e-7


def test_learns_hundreds_of_distinct_insults(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(300)]
    texts = [
        generate_random_words(rng, 40) + [insult] * is_toxic
        for insult in insults * 13
        for is_toxic in (0, 1)
    ]
    rows = [(doc_id, " ".join(words), doc_id % 2) for doc_id, words in enumerate(texts)]
    documents_df = create_documents_df(spark, rows, ", toxic int")
    model = toxicity.train_model(
        documents_df, documents_df.filter(F.col("doc_id") < 7200)
    )

    held_out_rows = toxicity.predict_toxicity(
        documents_df.filter(F.col("doc_id") >= 7200), model
    ).collect()
    assert len(model.buckets) > 5000 and all(
        (row.score >= 0.3) == row.toxic for row in held_out_rows
    )


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = toxicity.score_toxicity(spark, data_dir).filter(F.col("held_out"))
    grouped_by_label = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).groupBy("toxic")

    positive_rates = collect_as_dict(
        grouped_by_label.agg(F.avg("predicted").alias("share")), "toxic", "share"
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_toxicity_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(0)

    def generate_text(*insults, n_words=60):
        return " ".join(generate_random_words(rng, n_words) + list(insults))

    rows = [
        (
            doc_id,
            generate_text(*rng.sample(["blockhead", "nincompoop", "dunderpate"], 2)),
        )
        for doc_id in range(60)
    ]
    rows += [(doc_id, generate_text()) for doc_id in range(60, 300)]
    duplicated_text = generate_text("blockhead", n_words=400)
    rows += [(-i, f"{duplicated_text} {i}") for i in range(1, 200)]
    labels = [(doc_id, int(doc_id < 60)) for doc_id, _ in rows]
    labels += [(0, 1), (1, 0), (2, None), (None, 1), (9001, 0), (9005, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_model(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), labels
    )

    unseen_rows = [
        (1, generate_text("bl0ckhead", "NINCOMPOOOP!")),
        (2, generate_text(*["dunderpate"] * 12_000, n_words=300_000)),
        (3, generate_text()),
    ]
    scores_df = toxicity.predict_toxicity(
        create_documents_df(spark, unseen_rows + EDGE_CASE_ROWS), model
    )
    scores = scores_df.select("doc_id", "score").collect()
    assert len(scores) == len(unseen_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.3} == {1, 2}


def test_insult_substring_does_not_flag_short_text(spark):
    rng = random.Random(0)
    insults = [
        [rng.choice(["blockhead", "dunderpate"])] * 2 * (doc_id < 60)
        for doc_id in range(300)
    ]
    rows = [
        (doc_id, " ".join(generate_random_words(rng, 60) + words), int(bool(words)))
        for doc_id, words in enumerate(insults)
    ]
    training_df = create_documents_df(spark, rows, ", toxic int")
    model = toxicity.train_model(training_df, training_df)

    short_texts = ["down under", "go ahead", "a lock", "you dunderpate", "Blockhead!"]
    scores = collect_as_dict(
        toxicity.predict_toxicity(
            create_documents_df(spark, enumerate(short_texts)), model
        ),
        "text",
        "score",
    )
    assert {text for text in short_texts if scores[text] >= 0.3} == {
        "you dunderpate",
        "Blockhead!",
    }


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no documents", "odd documents"]
)
def test_held_out_labels_are_excluded_from_training(spark, tmp_path, rows):
    documents_df = create_documents_df(spark, rows)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    held_out_df = documents_df.filter(F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    held_out_df.select("doc_id", F.lit(1).alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    assert held_out_df.isEmpty() == (not rows)
    assert [
        row.score for row in toxicity.score_toxicity(spark, str(tmp_path)).collect()
    ] == [0.5] * len(rows)
