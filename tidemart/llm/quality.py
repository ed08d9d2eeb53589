"""Quality rules whose thresholds follow the data, with DataFrame functions only.

Each text is measured: how long its words are, how many symbols and capitals it has, how much
of it repeats. What is normal differs by language and source, so no measure has a fixed
cutoff. Quantile sketches of every measure are built per language and source; sketches of
small groups are merged up to their language. A text is rejected if a measure lies far
outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import materialize

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\f\r"
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words of the windows that are looked for twice in a text; a power of two.
WINDOW = 8
#: Texts of fewer words, or with a larger share of repeated ones, fail whatever their group is like.
MIN_WORDS, MAX_REPEATED = 20, 0.3
#: Distance from the middle half of a group, in widths of that half, from which a text is rejected.
FAR = 4.0
#: The measures, and the least width of their middle half: in a group without any spread, no text fails for a trifle.
MEASURES = {"word_length": 0.5, "symbols": 0.03, "capitals": 0.05, "duplicate_lines": 0.1, "repeated": 0.05}
#: Texts that a group needs for thresholds of its own; smaller ones use those of their language, or else of all texts.
OWN_GROUP = 200
#: Size of the sketches. Ranks of quantiles are off by less than 0.2 %.
SKETCH = 2000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words, given by hashes, that lie in windows found twice or more."""
    def doubled(step: int):
        """From the hashes of runs of ``step`` words to those of runs twice as long."""
        def pairs(runs: Column) -> Column:
            n = F.greatest(F.size(runs) - step, F.lit(0))
            return F.zip_with(F.slice(runs, 1, n), F.slice(runs, step + 1, n), lambda a, b: F.xxhash64(a, b))
        return pairs

    windows, step = hashes, 1
    while step < WINDOW:
        windows, step = _bind(windows, doubled(step)), 2 * step

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda acc, at: F.struct(at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")), lambda acc: acc["total"])

    def places(sorted_windows: Column) -> Column:
        """Places of the windows that equal the one before or after them in hash order."""
        hash_at = lambda i: F.get(sorted_windows, i)["h"]
        twice = F.filter(sorted_windows, lambda w, i: w["h"].eqNullSafe(hash_at(i - 1)) | w["h"].eqNullSafe(hash_at(i + 1)))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def count(w: Column) -> Column:
        in_order = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), covered(_bind(in_order, places))).otherwise(0)

    return _bind(windows, count)


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of each text; null counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_capitals (A-Z), n_lines (with a
    word), n_dup_lines (equal to an earlier one) and n_repeat_words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    line_counts = _bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")
    word_counts = _bind(words, lambda x: F.struct(
        F.size(x).alias("n"), F.length(F.array_join(x, "")).alias("chars"), _repeated_words(F.transform(x, lambda word: F.xxhash64(word))).alias("repeated"),
    ))
    found = docs.select(*keep, F.explode(F.array(F.struct(
        word_counts.alias("words"), line_counts.alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("symbols"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
    ))).alias("_counts"))
    count = lambda path: F.col(f"_counts.{path}").cast("bigint")
    return found.select(
        *keep, count("words.n").alias("n_words"), count("words.chars").alias("word_chars"), count("symbols").alias("n_symbols"),
        count("capitals").alias("n_capitals"), count("lines.n").alias("n_lines"), (count("lines.n") - count("lines.distinct")).alias("n_dup_lines"),
        count("words.repeated").alias("n_repeat_words"),
    )


def _rates() -> dict[str, Column]:
    """The measures of a text with words."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "word_length": share("word_chars", "n_words"), "symbols": share("n_symbols", "n_words"), "capitals": share("n_capitals", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "n_lines"), "repeated": share("n_repeat_words", "n_words"),
    }


def thresholds(texts: DataFrame) -> DataFrame:
    """Per language and source of ``texts`` (_lang, _source and the counts): lowest and highest normal value of each measure.

    One sketch per group and measure; those of languages and of all texts are merged from them.
    """
    sketched = texts.groupBy("_lang", "_source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate, SKETCH).alias(name) for name, rate in _rates().items()])
    sketched = materialize(sketched)
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name, SKETCH).alias(name) for name in MEASURES]]

    def fences(groups: DataFrame, level: str) -> DataFrame:
        bounds = []
        for name, least in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            far = FAR * F.greatest(high - low, F.lit(least))
            bounds.append(F.struct((low - far).alias("low"), (high + far).alias("high")).alias(name))
        return groups.select(*[c for c in groups.columns if c.startswith("_")], F.when(F.col("n") >= OWN_GROUP, F.struct(*bounds)).alias(level))

    languages, everything = fences(sketched.groupBy("_lang").agg(*merged), "of_lang"), fences(sketched.agg(*merged), "of_all")
    found = fences(sketched, "own").join(languages, "_lang").withColumn("of_all", everything.scalar())
    return found.select("_lang", "_source", F.coalesce("own", "of_lang", "of_all").alias("normal"))


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of ``docs``, its texts' counts, base_failed and kept.

    ``docs`` has text, lang and source. Every row is returned and judged by itself, so equal rows
    get equal verdicts. A null or empty text has no words and fails. Null languages and sources
    are groups like others. Columns of ``docs`` named like the results are replaced. Only texts
    that pass the base rules shape the thresholds; if fewer than OWN_GROUP do, no text fails
    them. An empty table gives no rows.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (*COUNTS, "base_failed", "kept", "_lang", "_source", "_counts")]
    group = {"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}
    counted = materialize(measured(docs.withColumns(group), [*keep, *group]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words"))
    judged = counted.join(materialize(thresholds(counted.where(~failed))), list(group), "left")
    normal = F.lit(True)
    for name, rate in _rates().items():
        normal &= F.coalesce(rate.between(F.col("normal")[name]["low"], F.col("normal")[name]["high"]), F.lit(True))
    return judged.select(*keep, *COUNTS, failed.alias("base_failed"), (~failed & normal).alias("kept"))


def drop_poor(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that :func:`judge` rejects; its columns stay as they are."""
    flagged = docs.select(F.struct(*docs.columns).alias("_row"), "text", "lang", "source")
    return judge(flagged, ["_row"]).where("kept").select("_row.*")
