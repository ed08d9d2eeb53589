"""Quality rules: counts against a plain recount, thresholds on groups of made-up texts and on labelled samples."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidemart.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    pick = random.Random(3)
    texts = [None, "", " ", "a", "\n\n", " a\tb\x0bc\x0cd\r\n a\tb ", "x y\nx y\nx  y\nx y", "é ü z #*$ %&|<>", "w " * 8, "w " * 9, "a b " * 10, "a b c d e f g h i " * 3000]
    texts += [" ".join(pick.choices("ab", k=pick.randint(5, 40))) for _ in range(60)]
    texts += ["a b c d e f g h x a b c d e f g h", "a b c d e f g h a b c d e f g"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)
    rows = quality.judge(docs, ["doc_id"]).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {i: recount(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept) for r in rows)


def made_up(pick, letters, n=60):
    return " ".join("".join(pick.choices("abcdefghij", k=letters)) for _ in range(n))


def test_thresholds_follow_the_group(spark):
    """Words of 12 letters are normal in one source and far off in another; small groups follow their language."""
    pick = random.Random(5)
    rows = [(made_up(pick, 12), "en", "chemistry") for _ in range(250)] + [(made_up(pick, 4), "en", "chat") for _ in range(800)]
    odd = [(made_up(pick, 12), "en", "chat"), (made_up(pick, 12), "en", "tiny"), (made_up(pick, 4), "en", "tiny"), (made_up(pick, 4).replace(" ", "$ "), "en", "chat"), (made_up(pick, 4).upper(), "en", "chat")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + odd)], SCHEMA)
    kept = {r.doc_id: r.kept for r in quality.judge(docs, ["doc_id"]).collect()}
    assert all(kept[i] for i in range(len(rows)))
    assert [kept[len(rows) + i] for i in range(len(odd))] == [False, False, True, False, False]


def test_odd_tables(spark):
    """Repeated rows, null groups and columns named like results."""
    text = made_up(random.Random(7), 5)
    docs = spark.createDataFrame([(text, None, None, True, 9)] * 3 + [(None, None, None, True, 9)], "text string, lang string, source string, kept boolean, n_words int")
    assert quality.drop_poor(docs).collect() == docs.limit(3).collect()
    assert quality.judge(docs).count() == 4
    assert quality.judge(docs.limit(0)).count() == quality.drop_poor(docs.limit(0)).count() == 0


def test_labelled_documents(spark, data_dir):
    """Most documents labelled as poor go, nearly all good ones stay."""
    folder = os.path.join(data_dir, "sf0.01")
    verdicts = quality.judge(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"]).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r.quality: r.kept for r in verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[0] < 0.1 and shares[1] > 0.9
