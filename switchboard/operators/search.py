"""Term index and ranked search over complaint tickets.

Tokens are maximal runs of Unicode letters and digits, lower-cased
(:func:`switchboard.functions.tokens`); positions count tokens from 0 within
one column of one ticket.  Everything is built from ``posexplode`` and
aggregations; per-group lists are bounded by one ticket's text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions import tokens

TEXT_COLUMNS = ("subject", "body")


def ticket_tokens(tickets: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """One row per token occurrence: ticket_id, column_name, pos, term."""
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
                      for c in columns])
    per_column = tickets.select("ticket_id", F.explode(parts).alias("p")).select(
        "ticket_id", "p.column_name", tokens(F.col("p.text")).alias("toks"))
    return per_column.select("ticket_id", "column_name",
                             F.posexplode("toks").alias("pos", "term"))


def ticket_postings(tickets: DataFrame) -> DataFrame:
    """Per (term, ticket, column): occurrences and their ascending positions."""
    return (ticket_tokens(tickets)
            .groupBy("term", "ticket_id", "column_name")
            .agg(F.count(F.lit(1)).alias("tf"),
                 F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions")))


def token_counts(tickets: DataFrame) -> DataFrame:
    """Tokens per ticket and column, the length statistics used for scoring."""
    return (tickets.select("ticket_id",
                           F.size(tokens("subject")).alias("subject_tokens"),
                           F.size(tokens("body")).alias("body_tokens")))


def write_index(postings: DataFrame, counts: DataFrame, root: str) -> None:
    """Write the postings sorted by term and ticket, and per-ticket token counts.

    A lookup skips all files and row groups whose range of terms misses its
    own, and a common word is spread over as many files as it fills.
    """
    (postings.repartitionByRange("term", "ticket_id").sortWithinPartitions("term", "ticket_id")
     .write.parquet(f"{root}/postings"))
    counts.write.parquet(f"{root}/token_counts")


def read_index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The postings and token counts of a written index."""
    return spark.read.parquet(f"{root}/postings"), spark.read.parquet(f"{root}/token_counts")


def _query_terms(spark: SparkSession, text: str) -> list[str]:
    """Tokens of a query string in order."""
    return spark.range(1).select(tokens(F.lit(text)).alias("terms")).first()["terms"]


def ticket_search(tickets: DataFrame, query: str, k: int, postings: DataFrame | None = None) -> DataFrame:
    """Best ``k`` tickets by sum over query terms of tf x ln(1 + N / df).

    N is the number of tickets and df(t) the tickets holding t in subject or
    body.  With the ``postings`` of a written index only those of the query's
    terms are read, and ``tickets`` may be its token counts; without, the
    tickets' texts are read.
    """
    terms = sorted(set(_query_terms(tickets.sparkSession, query)))
    hits = (ticket_postings(tickets) if postings is None else postings).where(F.col("term").isin(terms))
    tf = hits.groupBy("term", "ticket_id").agg(F.sum("tf").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tickets.select("ticket_id").distinct().count()
    # One part per query term, added in a fixed order, so equal tickets tie exactly.
    scored = (tf.join(F.broadcast(df), "term")
              .groupBy("ticket_id")
              .agg(F.sort_array(F.collect_list(F.col("tf") * F.log(1 + F.lit(float(n_docs)) / F.col("df")))).alias("parts")))
    ranked = scored.select("ticket_id", F.aggregate("parts", F.lit(0.0), lambda total, part: total + part).alias("score"))
    return ranked.orderBy(F.col("score").desc(), F.col("ticket_id").asc()).limit(k)


def ticket_phrase_search(tickets: DataFrame, phrase: str, postings: DataFrame | None = None) -> DataFrame:
    """Tickets containing the phrase as adjacent tokens in order within one
    column, with the number of hits in both columns.

    Each occurrence of the i-th phrase token at position p votes for a
    phrase start p - i; a start with votes from every phrase position is a
    hit.  ``postings`` are used as in :func:`ticket_search`.
    """
    words = _query_terms(tickets.sparkSession, phrase)
    if not words:
        return tickets.select("ticket_id", F.lit(0).cast("long").alias("hits")).limit(0)
    offsets = {word: [i for i, w in enumerate(words) if w == word] for word in words}
    hits = (ticket_postings(tickets) if postings is None else postings).where(F.col("term").isin(list(offsets)))
    places = F.coalesce(*(F.when(F.col("term") == w, F.array(*map(F.lit, at))) for w, at in offsets.items()))
    starts = (hits.withColumn("offset", F.explode(places))
              .select("ticket_id", "column_name", "offset", F.explode("positions").alias("pos"))
              .groupBy("ticket_id", "column_name", (F.col("pos") - F.col("offset")).alias("start"))
              .agg(F.count(F.lit(1)).alias("matched")))
    return (starts.where(F.col("matched") == len(words))
            .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("hits")))
