"""How far the requests of a run got: resume tokens, and gaps that make a run incomplete.

Both are read from landed pages, with the pagination settings that the scan used, so a load can
tell where the next run resumes and whether it may publish at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_paths import array_at, dotted_to_jsonpath
from .landed import REQUEST_KEY, parsed_doc
from .scan import Pagination


def text_at(doc: Column, path: str) -> Column:
    """The value at a dotted path as text; ``a[-1].id`` reads from the last element of ``a``."""
    array, last, rest = path.partition("[-1].")
    if last:
        return F.try_variant_get(F.try_element_at(array_at(doc, dotted_to_jsonpath(array)), F.lit(-1)),
                                 dotted_to_jsonpath(rest), "string")
    return F.try_variant_get(doc, dotted_to_jsonpath(path), "string")


def sent_token(p: Pagination) -> Column:
    """The token that a landed request carried; null where a chain starts."""
    if p.kind == "next_url":
        return F.col("url")
    if p.kind == "graphql_cursor":
        return F.try_variant_get(parsed_doc(F.col("request_body")), f"$.variables.{p.cursor_param}", "string")
    name = p.offset_param if p.kind == "offset" else p.cursor_param
    return F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit(name))


def next_token(p: Pagination) -> Column:
    """The token of the page that an answer says comes next; null at the end."""
    return text_at(F.col("doc"), p.next_url_key if p.kind == "next_url" else p.next_cursor_key)


def resume_tokens(pages: DataFrame, entrypoint: str | None, p: Pagination) -> DataFrame:
    """``run_id, chain_id, watermark``: where each chain of good pages resumes next time.

    The last URL with items, the last cursor sent, or the offset behind the last item; null if
    there is none, so that what was committed before stays. Pages are reduced to small columns before they are grouped.
    """
    n = F.coalesce(F.size(array_at(F.col("doc"), dotted_to_jsonpath(entrypoint))), F.lit(0))
    facts = pages.select("run_id", "chain_id", F.struct("page_no", "fetched_at").alias("at"), n.alias("n"),
                         sent_token(p).alias("token"))
    if p.kind == "offset":
        token = F.max(F.when(F.col("n") > 0, F.col("token").try_cast("bigint") + F.col("n"))).cast("string")
    elif p.kind == "next_url":
        token = F.max_by("token", F.when(F.col("n") > 0, F.col("at")))
    else:
        token = F.max_by("token", F.when(F.col("token").isNotNull(), F.col("at")))
    return facts.groupBy("run_id", "chain_id").agg(token.alias("watermark"))


def gaps(landed: DataFrame, answers: DataFrame, p: Pagination) -> DataFrame:
    """``run_id, chain_id, problem, token``: what keeps a run from being complete.

    ``unanswered``: no attempt at a request brought a good answer. ``not_requested``: an answer
    names a next page that its chain never asked for. ``landed`` holds all attempts and
    ``answers`` the good ones; no bodies are shuffled.
    """
    requests = landed.select(*REQUEST_KEY).distinct().alias("r")
    good = answers.select(*REQUEST_KEY).alias("g")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}")) for k in REQUEST_KEY]
    unanswered = requests.join(good, same, "left_anti").select(
        "run_id", "chain_id", F.lit("unanswered").alias("problem"), sent_token(p).alias("token"))
    followed = requests.select("run_id", "chain_id", sent_token(p).alias("token"))
    named = answers.select("run_id", "chain_id", next_token(p).alias("token")).where("token is not null").distinct()
    missing = named.join(followed, ["run_id", "chain_id", "token"], "left_anti").select(
        "run_id", "chain_id", F.lit("not_requested").alias("problem"), "token")
    return unanswered.unionByName(missing)
