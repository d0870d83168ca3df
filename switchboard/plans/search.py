"""Complaint-ticket search jobs.

Each job is ``job(spark, tables_dir) -> DataFrame``; the ``*_SQL`` constant
beside it states the same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators import search
from switchboard.session import work_path
from switchboard.sources import read_table

# Token occurrences of subject and body: lower-cased runs of letters and digits.
OCCURRENCES_CTE = r"""
cols AS (
  SELECT ticket_id, 'subject' AS column_name,
         [lower(x) FOR x IN regexp_extract_all(subject, '[\p{L}\p{Nd}]+')] AS toks FROM tickets
  UNION ALL
  SELECT ticket_id, 'body', [lower(x) FOR x IN regexp_extract_all(body, '[\p{L}\p{Nd}]+')] FROM tickets
),
occ AS (
  SELECT ticket_id, column_name, unnest(toks) AS term, unnest(range(len(toks))) AS pos FROM cols
)"""


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def ticket_postings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build and write the term index (sorted by term and ticket) and the
    per-ticket token counts; return the index read back."""
    tickets = _tickets(spark, tables_dir)
    root = out or work_path(spark, "ticket_index")
    search.write_index(search.ticket_postings(tickets), search.token_counts(tickets), root)
    return (spark.read.parquet(f"{root}/postings")
            .select("term", "ticket_id", "column_name", "tf",
                    F.col("positions").cast("array<int>").alias("positions")))


TICKET_POSTINGS_SQL = "WITH" + OCCURRENCES_CTE + """
SELECT term, ticket_id, column_name, count(*)::BIGINT AS tf,
       list_sort(list(pos::INT)) AS positions
FROM occ GROUP BY 1, 2, 3"""


def ticket_search(spark: SparkSession, tables_dir: str, query: str = "dropped signal",
                  k: int = 10, index: str | None = None) -> DataFrame:
    """Best k tickets for a word query by tf-idf, from a written index if its folder is given."""
    if index:
        postings, counts = search.read_index(spark, index)
        return search.ticket_search(counts, query, k, postings)
    return search.ticket_search(_tickets(spark, tables_dir), query, k)


TICKET_SEARCH_SQL = "WITH" + OCCURRENCES_CTE + r""",
q AS (SELECT DISTINCT unnest([lower(x) FOR x IN regexp_extract_all('dropped signal', '[\p{L}\p{Nd}]+')]) AS term),
n AS (SELECT count(*) AS n FROM tickets),
tf AS (SELECT term, ticket_id, count(*) AS tf FROM occ JOIN q USING (term) GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
s AS (
  SELECT ticket_id, round(sum(tf * ln(1 + n.n / df)), 9) AS score
  FROM tf JOIN df USING (term) CROSS JOIN n GROUP BY ticket_id
)
SELECT ticket_id, score FROM s WHERE score > 0 ORDER BY score DESC, ticket_id LIMIT 10"""


def ticket_phrase_search(spark: SparkSession, tables_dir: str,
                         phrase: str = "no service", index: str | None = None) -> DataFrame:
    """Tickets containing a phrase as adjacent words, with hit counts."""
    if index:
        postings, counts = search.read_index(spark, index)
        return search.ticket_phrase_search(counts, phrase, postings)
    return search.ticket_phrase_search(_tickets(spark, tables_dir), phrase)


TICKET_PHRASE_SEARCH_SQL = "WITH" + OCCURRENCES_CTE + r""",
ptoks AS (SELECT [lower(x) FOR x IN regexp_extract_all('no service', '[\p{L}\p{Nd}]+')] AS toks),
p AS (SELECT unnest(toks) AS term, unnest(range(len(toks))) AS off FROM ptoks),
hits AS (
  SELECT o.ticket_id, o.column_name, o.pos
  FROM occ o
  WHERE (SELECT count(*) FROM p) > 0 AND NOT EXISTS (
    SELECT 1 FROM p WHERE NOT EXISTS (
      SELECT 1 FROM occ o2
      WHERE o2.ticket_id = o.ticket_id AND o2.column_name = o.column_name
        AND o2.pos = o.pos + p.off AND o2.term = p.term))
)
SELECT ticket_id, count(*)::BIGINT AS hits FROM hits GROUP BY ticket_id"""
