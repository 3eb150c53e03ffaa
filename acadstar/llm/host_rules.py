"""Quality rules judged by host: how far a failed rule counts depends on the host's record.

Every document is measured once. A document that fails a base rule goes. The
softer rules (symbols, repeated lines, word length) also fire on honest
tables, code or poems, so their failures are first added up by host, over the
pages that pass the base rules. Each host's failure rate is shrunk towards the
rate of all hosts by a beta prior whose strength is estimated from the spread
between hosts: a host with three pages keeps close to the prior, one with a
million speaks for itself. On a host that fails at most half as often as all
hosts do, a soft failure is forgiven; elsewhere the document goes. Where hosts
do not differ beyond chance, none is forgiven. A document that fails no rule is never dropped for its host's sake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acadstar.llm.text import WORD_CHAR, let, words
from acadstar.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PCT = 30
SYMBOLS = "#*$%&|<>"
MAX_SYMBOLS_PER_100_WORDS = 20
MAX_DUP_LINES_PCT = 30
WORD_LENGTH_RANGE = (2, 15)
TRUSTED_SHARE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a run of eight words found twice or more, each word counted once."""
    def covered(windows: Column) -> Column:
        # One sort of plain longs brings equal windows together: high bits of the hash, then the position.
        # A hash is compared in full before two neighbours count as equal.
        low = F.when(F.size(windows) < 1 << 16, F.lit((1 << 16) - 1)).otherwise(F.lit((1 << 28) - 1)).cast("long")
        keys = let(low, lambda m: F.sort_array(F.transform(
            windows, lambda h, i: h.bitwiseAND(F.bitwise_not(m)).bitwiseOR(i.cast("long")))))
        order = let(keys, lambda s: let(low, lambda m: F.transform(s, lambda x: x.bitwiseAND(m).cast("int"))))

        def repeats(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(windows, x) == F.get(windows, F.get(s, k)), F.lit(False))
            return F.sort_array(F.filter(F.transform(
                s, lambda x, k: F.when(same(x, k + 1) | ((k > 0) & same(x, k - 1)), x).otherwise(F.lit(-1))),
                lambda x: x >= 0))

        # Sorted starts: each adds the words up to the next start, eight at most.
        return let(let(order, repeats), lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, x: a + x))

    def of_hashes(h: Column) -> Column:
        windows = F.filter(F.transform(h, lambda _, i: F.when(
            i <= F.size(h) - WINDOW, F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))), lambda x: x.isNotNull())
        return let(windows, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0)).otherwise(covered(x)))

    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), of_hashes))


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike(WORD_CHAR))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measure(docs: DataFrame, host: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The measures of every whole text, beside its id and host. A null text measures 0 throughout."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        *keep, F.col(host).alias("_host"), counted.alias("_m"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        F.size(F.split(text, "\n", -1)).alias("_lines"),
    ).select(*keep, "_host", "_m.*", "n_symbols", "n_dup_lines", "_lines")


def judge(measured: DataFrame, trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """Add base_failed, soft_failures, host_rate and kept to measured documents."""
    low, high = WORD_LENGTH_RANGE
    soft = ((100 * F.col("n_symbols") > MAX_SYMBOLS_PER_100_WORDS * F.col("n_words")).cast("int")
            + (100 * F.col("n_dup_lines") > MAX_DUP_LINES_PCT * F.col("_lines")).cast("int")
            + (~F.col("word_chars").between(low * F.col("n_words"), high * F.col("n_words"))).cast("int"))
    rows = measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")),
        "soft_failures": soft,
    })
    hosts = rows.groupBy("_host").agg(
        F.count_if(~F.col("base_failed")).alias("pages"),
        F.count_if(~F.col("base_failed") & (F.col("soft_failures") > 0)).alias("failed"))
    alpha, beta = beta_prior(hosts)
    trusted = F.col("host_rate") <= trusted_share * alpha / (alpha + beta)
    rates = hosts.select(F.col("_host").alias("_rated"),
                         ((F.col("failed") + alpha) / (F.col("pages") + alpha + beta)).alias("host_rate"))
    return (rows.join(rates, F.col("_host").eqNullSafe(F.col("_rated")), "left")
            .withColumn("kept", ~F.col("base_failed")
                        & ((F.col("soft_failures") == 0) | trusted)))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Moment estimate of the beta distribution of failure rates over hosts with at least two pages.

    The spread that page counts alone explain is taken off first. Where the
    hosts do not differ beyond it, the prior weighs as much as 1,000 pages;
    without any host it is uniform.
    """
    rate = F.col("failed") / F.col("pages")
    row = hosts.where("pages > 1").agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("pages")).alias("noise")).first()
    if row is None or row["mean"] is None:
        return 1.0, 1.0
    mean = min(max(row["mean"], 1e-4), 1 - 1e-4)
    limit = mean * (1 - mean)
    between = max(row["spread"] - limit * row["noise"], limit / 1001)
    weight = max(limit / between - 1, 1.0)
    return mean * weight, (1 - mean) * weight


def host_quality(docs: DataFrame, host: str = "source", trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """Measure and judge every document by its own text and its host's record.

    Takes doc_id, text and the host column; other columns play no part. One
    row per input row, repeated rows included. A null or empty text has no
    words and so fails. Documents with a null host share one nameless host.
    """
    measured = materialize(measure(docs, host), "host-rules")
    return judge(measured, trusted_share).select(
        "doc_id", *MEASURES, "base_failed", "soft_failures", "host_rate", "kept")


def drop_failing(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that stay, with all columns of `docs`.

    The rules are judged row by row on a copy that carries a row number of
    its own, so repeated ids are judged separately.
    """
    names = docs.columns
    packed = docs.select(F.struct(*names).alias("_doc"), F.col("text").alias("text"), F.col(host).alias("_source"))
    measured = materialize(measure(packed, "_source", ("_doc",)), "host-rules")
    return judge(measured).where("kept").select("_doc.*").select(*names)
