"""Quality rules: does a text read like trusted texts or like the raw crawl?

Words and word pairs are hashed into a fixed number of buckets.  The bucket
shares in trusted documents and in the whole corpus are two multinomials, to
which each distinct line adds once, however many copies it has; a document's score is the mean log-likelihood ratio of its n-grams, so long and
short texts compare.  Plain counts (length, symbols, repeats) come with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import fresh, let, read_table, without, words_of

BUCKETS = 1 << 14
#: Trusted documents that the target distribution is taken from, at most.
TRUSTED = 20_000
#: N-grams a bucket that the trusted documents are taken to hold beforehand,
#: spread as in the raw corpus, so that buckets with little evidence stay neutral.
PRIOR = 10.0
#: Least mean log-likelihood ratio of a document that stays.
LEAST_SCORE = -0.055
MIN_WORDS = 50
#: Share of words in repeated three-word runs, in percent, up to which a text passes.
MAX_REPEATED = 50
SYMBOLS = "[#*$%&|<>]"


def hashed_ngrams(words: Column) -> Column:
    """Buckets of all words and word pairs of a text."""
    singles = F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))
    pairs = F.transform(words, lambda w, i: F.pmod(F.hash(w, F.get(words, i + 1)), F.lit(BUCKETS)))
    return F.concat(singles, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word runs that occur twice or more.

    Runs sorted by their hash stand beside their equals; back in text order,
    each repeated run adds the words that the one before does not cover.
    """
    runs = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    runs = F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
        places = F.array_sort(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, p: F.struct(
            (p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n")))["n"]

    return let(F.sort_array(runs), covered)


def facts(text: Column, weights: Column) -> Column:
    """The counts that the plain rules use, and the score, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        total = F.aggregate(hashed_ngrams(words), F.lit(0.0), lambda a, g: a + F.get(weights, g))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            (total / F.greatest(2 * F.size(words) - 1, F.lit(1))).alias("score"))

    return let(words_of(text), of_words)


def bucket_weights(df: DataFrame, text: Column, trusted: Column) -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, from all of df;
    0 where df has no word of a bucket.

    Equal lines count once, and as trusted if one of them is: else a good text
    with many copies that nobody has labelled would look typical of the raw crawl.
    """
    spark = df.sparkSession
    lines = df.select(trusted.alias("trusted"), F.explode(F.split(text, "\n")).alias("line"))
    lines = lines.groupBy(F.trim("line").alias("line")).agg(F.max("trusted").alias("trusted"))
    grams = lines.select("trusted", F.explode(let(words_of(F.col("line")), hashed_ngrams)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
    counts = spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    rows = counts.agg(F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"),
                      F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("rows"))

    def ratio(row: Column) -> Column:
        raw = row["raw"] / F.nullif("n_raw", F.lit(0))
        target = (row["target"] + PRIOR * BUCKETS * raw) / (F.col("n_target") + PRIOR * BUCKETS)
        return F.coalesce(F.log(target / F.nullif(raw, F.lit(0.0))), F.lit(0.0))

    return rows.select(F.transform("rows", ratio).alias("weights"))


def judge_quality(df: DataFrame, trusted_ids: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """df with `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `base_failed`, `kept` and `score`.

    trusted_ids: one column, keys of documents known to be good; TRUSTED of
    them at most are used, those with the least hashes.  Null and empty texts
    have no words and fail.  Columns of df with these names are replaced.
    """
    ids = trusted_ids.toDF("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(TRUSTED)
    value = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marked = value.join(F.broadcast(ids), F.col("key") == F.col("id"), "left")
    model = bucket_weights(marked, F.col("text"), F.col("id").isNotNull())

    weights = fresh(df, "weights")
    columns = without(df, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"])
    # As a generated row, the facts are computed once, whatever is filtered or selected later.
    found = facts(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.col(weights))
    judged = df.withColumn(weights, model.scalar()).select(*columns, F.inline_outer(F.array(found)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    kept = ~failed & (F.col("score") >= LEAST_SCORE)
    return judged.select(*judged.drop("score").columns, failed.alias("base_failed"), kept.alias("kept"), "score")


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, trusted_documents(spark, sf_dir)).drop("text")
