"""Personal data in text: fixed forms first, then what stands where such data stands.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.
They are the seeds of a second search. The two words before a seed are a lexical pattern,
and so is the last of them alone, as a label may follow any word or open the text;
patterns and the values that follow them form a graph, on which Spark scores both in turn:
a pattern is good if most of its values are of one kind, a value is good if its patterns
are. Patterns above a high score then reveal identifiers whose form is unusual, such as a
phone number without its country code.

All work is done with DataFrame functions. Texts are read once; patterns are scored on the
small table of what was found in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .inputs import written

#: Kinds in order, with their forms. The look-behinds only skip starts that cannot match.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=[0-9](?:[ -]?[0-9]){13})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Digit groups from the start of a word on, such as ``(415) 555-9999``. An IP address ends them, and
#: 19 groups hold the longest card number.
GROUPS = r"[^\s\w@]*+[0-9]++(?:\)?(?: ?[-/] ?|[ .]?)\(?(?!(?:[0-9]++\.){3}[0-9])[0-9]++(?![\w@])){1,18}"
#: Words that may be identifiers: with an at sign or a digit. Group 1 has the digit groups that start there.
OTHER = rf"(?<!\S)(?=\S*?[0-9@])(?=({GROUPS})?)\S++"
#: What an identifier found by its pattern must look like, without punctuation around it. It ends with a
#: word; numbers after it may follow. A phone number of ten digits in one word is whole.
SHAPES = {
    "email": r"^[^@\s]+@[^@\s]+(?!\S)",
    "ip": r"^[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,}(?!\S)",
    "card": r"^(?:[^0-9]*[0-9]){12,19}[^0-9\s]*(?!\S)",
    "phone": r"^[(0-9](?:(?:[^0-9A-Za-z\s]*[0-9]){9,14}|(?:[^0-9A-Za-z]*[0-9]){6,14})(?!\S)",
}
ROUNDS = 3
#: Matches of a text that are placed together.
SLICE = 500
#: A pattern needs so many different seeds, and this score, before it reveals others.
MIN_SEEDS = 5
MIN_SCORE = 0.8
#: Unknown values that each pattern is taken to have besides those seen.
PRIOR = 1.0

_FOUND = "array<struct<kind: string, start: int, end: int, value: string, before: array<string>>>"
#: SQL: the patterns of a match ``x``.
_PATTERNS = "array_distinct(array(array_join(reverse(x.before), ' '), array_join(slice(x.before, 1, 1), ' ')))"


def _matches(text: str, kind: str, form: str, longer: int = 0) -> str:
    """SQL: matches of a form with their places in code points and the two words before them, last first.

    Where the group ``longer`` of the form reaches beyond the match, it is the value.
    """
    form = form.replace("\\", "\\\\").replace("'", "\\'")
    more = f", regexp_extract_all({text}, '{form}', {longer})" if longer else ""
    value = "if(length(x.`2`) > length(x.`0`), x.`2`, x.`0`)" if longer else "x.`0`"
    # in slices, so that the list of a text with very many matches is not copied for each of them
    return f"""aggregate(
        transform(array(arrays_zip(regexp_extract_all({text}, '{form}', 0), split({text}, '{form}', -1){more})),
                  z -> transform(sequence(0, size(z) div {SLICE}), i -> slice(z, i * {SLICE} + 1, {SLICE})))[0],
        named_struct('at', 0, 'tail', '', 'found', cast(array() as array<{_FOUND}>)),
        (all, part) -> aggregate(part, named_struct('at', all.at, 'tail', all.tail, 'found', cast(array() as {_FOUND})),
        (s, x) -> named_struct(
            'at', s.at + length(x.`1`) + coalesce(length(x.`0`), 0),
            'tail', if(x.`0` is null, '', right(concat(s.tail, x.`1`, x.`0`), 80)),
            'found', if(x.`0` is null, s.found, concat(s.found, array(named_struct(
                'kind', {kind}, 'start', s.at + length(x.`1`), 'end', s.at + length(x.`1`) + length({value}), 'value', {value},
                'before', slice(reverse(regexp_extract_all(lower(right(concat(s.tail, x.`1`), 80)), '\\\\S+', 0)), 1, 2)))))),
        s -> named_struct('at', s.at, 'tail', s.tail, 'found', concat(all.found, array(s.found)))),
        all -> flatten(all.found))"""


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


#: Checks of the kinds that have one; a match that fails is dropped.
_VALID = {
    "ip": "forall(split(x.value, '[.]'), p -> cast(p as double) <= 255)",
    "card": f"""length({_digits('x.value')}) <= 19 and aggregate(
        transform(split(reverse({_digits('x.value')}), ''), (d, i) -> cast(d as int) * (1 + i % 2)),
        0, (s, d) -> cast(s + d div 10 + d % 10 as int)) % 10 = 0""",
    "phone": f"length({_digits('x.value')}) between 10 and 15",
}


def found_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_key, base, other`` for each row: identifiers by form, sorted by place and
    then kind, and other words or digit groups that may be identifiers."""
    text = "text"
    by_kind = [f"filter({_matches(text, repr(kind), form)}, x -> {_VALID.get(kind, 'true')})"
               for kind, form in KINDS.items()]
    order = "array(" + ", ".join(map(repr, KINDS)) + ")"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    base = F.when(F.col("text").rlike("[0-9@]"), F.expr(f"""array_sort(concat({', '.join(by_kind)}), (a, b) ->
        if(a.start != b.start, a.start - b.start, cast(array_position({order}, a.kind) - array_position({order}, b.kind) as int)))"""))
    other = F.when(F.col("text").rlike("[0-9@]"), F.expr(f"""filter(
        {_matches(text, 'cast(null as string)', OTHER, 1)}, x -> length({_digits('x.value')}) >= 7 or contains(x.value, '@'))"""))
    none = F.expr(f"cast(array() as {_FOUND})")
    return rows.select("id", F.xxhash64("text").alias("text_key"), F.coalesce(base, none).alias("base"),
                       F.coalesce(other, none).alias("other")).withColumn(
        "other", F.expr("filter(other, x -> not exists(base, b -> b.start < x.end and x.start < b.end))"))


def score_patterns(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, kind, score, seeds`` from ``pattern, value, kind`` (null: not a seed).

    A seed's score is 1. A pattern's score for a kind is the sum of its values' scores over
    the number of its values; another value's score is the mean of its patterns' scores.
    """
    links = links.where("pattern != ''").groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
    totals = links.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = links.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("score"))
    unknown = links.where("kind is null").select("pattern", "value")
    learned = None
    for at in range(rounds):
        known = seeds.withColumn("seed", F.lit(1))
        if learned is not None:
            known = known.unionByName(unknown.join(learned, "value").withColumn("seed", F.lit(0)))
        patterns = written(
            known.groupBy("pattern", "kind").agg(F.sum("score").alias("s"), F.sum("seed").alias("seeds"))
            .join(totals, "pattern")
            .select("pattern", "kind", (F.col("s") / (F.col("n") + PRIOR)).alias("score"), "seeds"), "patterns")
        if at < rounds - 1:
            of_value = unknown.groupBy("value").agg(F.count("*").alias("patterns"))
            learned = (unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.sum("score").alias("s"))
                       .join(of_value, "value").select("value", "kind", (F.col("s") / F.col("patterns")).alias("score")))
    return patterns


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_key, base, added`` for each row: identifiers by form, and those that only
    their pattern reveals.

    A span has ``kind, start, end, value`` in code points, the end exclusive. A null or empty
    text has none. Repeated rows each get the same spans; an empty table gives no rows.
    Other columns are not read.
    """
    found = written(found_spans(docs, id_col, text_col), "spans")
    links = found.select(F.explode(F.concat("base", "other")).alias("x")).select(
        F.explode(F.expr(_PATTERNS)).alias("pattern"), "x.value", "x.kind")
    strong = score_patterns(links).where((F.col("score") >= MIN_SCORE) & (F.col("seeds") >= MIN_SEEDS)).select(
        "pattern", "kind", F.round("score", 6).alias("score"))
    trimmed = r"'^[^A-Za-z0-9(]+|[^A-Za-z0-9]+$'"
    shape = "case kind " + " ".join(
        f"when '{k}' then '" + v.replace("\\", "\\\\") + "'" for k, v in SHAPES.items()) + " end"
    added = (
        found.where("size(other) > 0").select("id", "text_key", F.explode("other").alias("x"))
        .withColumn("pattern", F.explode(F.expr(_PATTERNS))).join(strong, "pattern")
        .withColumn("value", F.expr(f"regexp_extract(regexp_replace(x.value, {trimmed}, ''), {shape}, 0)")).where("value != ''")
        .withColumn("start", F.expr("x.start + locate(value, x.value) - 1"))
        .groupBy("id", "text_key").agg(F.array_sort(F.collect_set(F.struct(
            F.col("start"), (-F.col("start") - F.length("value")).alias("last"), (-F.col("score")).alias("rank"),
            F.col("kind"), F.col("value")))).alias("added"))
        # of spans within each other the longest stays, of equal ones that with the best pattern
        .withColumn("added", F.expr("""aggregate(added,
            named_struct('end', 0, 'kept', cast(array() as array<struct<kind: string, start: int, end: int, value: string>>)),
            (s, x) -> if(-x.last <= s.end, s, named_struct('end', -x.last, 'kept', concat(s.kept, array(
                named_struct('kind', x.kind, 'start', x.start, 'end', -x.last, 'value', x.value))))),
            s -> s.kept)"""))
    )
    a, b = found.alias("a"), added.alias("b")
    return a.join(b, F.expr("a.id <=> b.id and a.text_key = b.text_key"), "left").select(
        "a.id", "a.text_key", F.expr("transform(base, x -> struct(x.kind, x.start, x.end, x.value))").alias("base"),
        F.expr("""coalesce(added, cast(array() as array<struct<kind: string, start: int, end: int, value: string>>))""").alias("added"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def all_spans() -> Column:
    """Base and added spans by place, then kind as listed in KINDS, then end."""
    kind = "array_position(array(" + ", ".join(map(repr, KINDS)) + "), {}.kind)"
    return F.expr(f"""array_sort(concat(base, added), (a, b) -> case when a.start != b.start then a.start - b.start
        when a.kind != b.kind then cast({kind.format('a')} - {kind.format('b')} as int) else a.end - b.end end)""")


def mask_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each identifier replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced together, by the kind of the first. Texts without
    identifiers stay as they are, null ones too.
    """
    spans = private_spans(docs, id_col, text_col).withColumn("spans", all_spans()).where("size(spans) > 0").select(
        "id", "text_key", "spans").dropDuplicates(["id", "text_key"])
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    a, b = rows.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit("")))).alias("a"), spans.alias("b")
    masked = F.expr("""aggregate(spans, named_struct('at', 0, 'parts', cast(array() as array<string>)), (s, x) ->
        if(x.start < s.at, named_struct('at', greatest(s.at, x.end), 'parts', s.parts), named_struct(
            'at', x.end, 'parts', concat(s.parts, array(substring(text, s.at + 1, x.start - s.at), concat('[', upper(x.kind), ']'))))),
        s -> concat(array_join(s.parts, ''), substring(text, s.at + 1)))""")
    joined = a.join(b, F.expr("a.id <=> b.id and a.text_key = b.text_key"), "left")
    new = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked)
    return joined.select(F.col("document").withField(text_col, new).alias("document")).select("document.*")
