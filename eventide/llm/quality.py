"""Quality rules: measures of each text, failure rates of each host, and verdicts from both."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.streaming.tables import new_job_dir

SHINGLE = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column, width: int) -> Column:
    """How many places lie in the stretches of `width` that begin at the sorted `starts`."""

    def add(total: Column, start: Column) -> Column:
        fresh = F.least(F.lit(width), start + width - total["end"])
        return F.struct((total["n"] + fresh).alias("n"), (start + width).alias("end"))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, zero, add, lambda total: total["n"])


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in 5-word windows found at least twice in the text."""
    count = F.size(words) - SHINGLE + 1
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    window = lambda codes: F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(SHINGLE)]),
    )

    def starts(pairs: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(pairs, i)["code"] == F.get(pairs, j)["code"], F.lit(False))
        twice = F.filter(
            F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: same(i, i - 1) | same(i, i + 1)
        )
        return F.sort_array(F.transform(twice, lambda i: F.get(pairs, i)["at"]))

    def repeats(codes: Column) -> Column:
        pairs = F.transform(codes, lambda code, at: F.struct(code.alias("code"), at.alias("at")))
        slow = _let(F.sort_array(pairs), lambda ordered: _covered(starts(ordered), SHINGLE))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0)).otherwise(slow)

    return F.when(count < 2, F.lit(0)).otherwise(_let(_let(hashed, window), repeats))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns named in MEASURES, computed from every whole text.

    Words are what stands between ASCII white space, and only lines with a word count. n_dup_lines
    counts lines equal to an earlier one, word_chars the characters in words, and n_symbols the
    characters # * $ % & | < >. Texts that are null or have no words measure 0. Columns of the same
    names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = whole
    for code in range(0x09, 0x0E):
        spaced = F.replace(spaced, F.lit(chr(code)), F.lit(" "))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.array_remove(F.split(spaced, " "), "")
    of_words = lambda words: F.struct(
        F.size(words).alias("n_words"), _repeated_words(words).alias("n_repeat_words")
    )
    of_lines = lambda lines: F.struct(
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
    )
    found = docs.withColumns({"_words": _let(words, of_words), "_lines": _let(lines, of_lines)})
    values = {
        "n_words": F.col("_words.n_words"),
        "word_chars": F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.col("_lines.n_lines"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
    }
    return found.withColumns({n: v.cast("long") for n, v in values.items()}).drop("_words", "_lines")


def fails_base_rules() -> Column:
    """Texts of fewer than 10 words, or with over a fifth of their words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fails_strict_rules() -> Column:
    """Texts with a symbol for every tenth word, or with over half of their lines repeated."""
    return (10 * F.col("n_symbols") > F.col("n_words")) | (2 * F.col("n_dup_lines") > F.col("n_lines"))


def host_failure_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Share of failing documents of each host, shrunk towards the rate that hosts usually have.

    Returns `host`, `documents`, `failures` and `failure_rate`. The beta prior has the mean and the
    spread of the rates of all hosts, less the spread that chance alone gives; hosts with few
    documents move most. Rows without host are left out.
    """
    failed = (fails_base_rules() | fails_strict_rules()).cast("long")
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
    hosts = hosts.agg(F.count("*").alias("documents"), F.sum(failed).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    mean, spread, chance = hosts.agg(
        F.sum("failures") / F.sum("documents"), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first() or (None, None, None)
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    binomial = mean * (1 - mean)
    own_spread = max((spread or 0.0) - binomial * (chance or 0.0), binomial * 1e-4)
    weight = max(binomial / own_spread - 1, 1.0)
    return hosts.withColumn(
        "failure_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    )


def judge_documents(measured: DataFrame, host: str = "source", trusted_rate: float = 0.05) -> DataFrame:
    """Decide which of the documents that `measure_texts` returned to keep.

    Adds `base_failed`, `failure_rate` of the host and `kept`. Documents that fail a base rule go.
    Those that fail only a strict rule go if their host's shrunken failure rate is over
    `trusted_rate`; hosts that seldom fail, and documents without host, get the benefit of the
    doubt. Documents that fail no rule always stay. The rows are written once below the session's
    checkpoint folder, so leave out columns that the result doesn't need.
    """
    spark, path = measured.sparkSession, new_job_dir(measured.sparkSession, "quality")
    measured.drop("failure_rate").write.parquet(f"{path}/documents")
    measured = spark.read.parquet(f"{path}/documents")
    rates = host_failure_rates(measured, host).select(F.col("host").alias("_host"), "failure_rate")
    rates.write.parquet(f"{path}/hosts")
    rates = spark.read.parquet(f"{path}/hosts")
    doubtful = F.coalesce(F.col("failure_rate") > trusted_rate, F.lit(False)) & fails_strict_rules()
    return (
        measured.join(rates, F.col(host) == F.col("_host"), "left")
        .drop("_host")
        .withColumn("base_failed", fails_base_rules())
        .withColumn("kept", ~fails_base_rules() & ~doubtful)
    )
