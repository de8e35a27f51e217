"""Exact token totals for every context limit, from one histogram of document lengths.

Documents are encoded whole and counted by length; that histogram is tiny beside the
corpus. Sums over its longer lengths then answer, for each limit, how many documents fit,
how many tokens are kept when documents are cut at the limit, and which quantile it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import rank_file, token_count_udf

#: Lengths per block: sums run within blocks in parallel, and over the few block totals.
BLOCK = 1024


def length_histogram(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length.

    A null text has no tokens, like an empty one; repeated rows count each time; an empty
    table gives no rows. Other columns are not read.
    """
    count = token_count_udf(rank_file(tokenizer_dir))
    return docs.select(count(F.col(text)).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``docs_longer`` and ``tokens_longer`` sum the documents beyond the limit, ``docs_total``
    and ``tokens_total`` all of them, ``tokens_truncated`` what is left when every document
    is cut at the limit, and ``quantile`` the share of documents that fit. Between two
    lengths that occur, ``tokens_truncated`` grows by ``docs_longer`` per token.
    """
    cells = histogram.select(
        "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = cells.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"),
        *(F.sum(c).over(every).alias(f"{c}_total") for c in "dt"))
    longer = Window.partitionBy("block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)

    def beyond(value: str, rest: str):
        return F.coalesce(F.sum(value).over(longer), F.lit(0)) + F.col(rest)

    return cells.join(blocks, "block").select(
        "n_tokens", "n_docs",
        beyond("n_docs", "d_later").alias("docs_longer"), beyond("tokens", "t_later").alias("tokens_longer"),
        F.col("d_total").alias("docs_total"), F.col("t_total").alias("tokens_total"),
    ).withColumns({
        "tokens_truncated": F.expr("tokens_total - tokens_longer + n_tokens * docs_longer"),
        "quantile": F.expr("(docs_total - docs_longer) / docs_total"),
    })
