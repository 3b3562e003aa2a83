"""Finding personal data by bootstrapped contextual extraction, with built-in functions only.

Emails, IP addresses, card numbers and phone numbers in their standard formats are the seeds. The
one or two words on either side of a mention are its patterns, such as ``reach me at _``. Patterns
and the strings that fill them form a graph whose two sides score each other in turn: a pattern is
trusted if known identifiers fill it and ordinary words do not, and whatever else fills a trusted
pattern becomes known, wherever it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    forall,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    stack,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from featuretide.functions.columns import explode_records, record
from featuretide.functions.numbers import or_zero
from featuretide.llm.documents import (
    document_key,
    get_unused_column_name,
    text_or_empty,
    join_result_column,
)
from featuretide.llm.spans import mask_spans
from featuretide.operators.lookup import Lookup
from featuretide.session import materialize, stored

# The formats of the seeds. Possessive repeats, and starts only where a run starts, leave the
# matches as they are but keep time linear and the stack flat on any text.
SEED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_PATTERNS)
DISCOVERED_KIND = "identifier"

# What could be an identifier: a token with a digit, @ or _, or groups of digits.
IDENTIFIER_HINT_PATTERN = "[0-9@_]"
CANDIDATE_PATTERN = (
    rf"(?<![\w@])(?<![\w@][./+-])(?=(?:[A-Za-z]++[./+-]?)*+{IDENTIFIER_HINT_PATTERN})"
    r"[\w@]++(?:(?:[./+-]|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[\w@]++)*+"
)
MIN_CANDIDATE_LENGTH = 6

WORD_PATTERN = r"\p{L}+"
CONTEXT_LENGTH = 80

# With the number of its instance, this stands for a mention among the words of a text.
MARKER_CHAR = "\x01"

# Most phrases have too many ordinary neighbours in this share of the texts already.
PROBE_FRACTION = 0.02


@dataclass(frozen=True)
class BootstrapSettings:
    """When a pattern is trusted, and how often patterns and identifiers score each other.

    A pattern needs ``min_support`` different known identifiers and ``min_confidence``. A filler
    that looks like an identifier but is not yet known counts ``unknown_weight`` against it.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.25


def find_personal_data(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    output: str = "spans",
) -> DataFrame:
    """Add each document's spans of personal data, ordered by start and then by kind.

    Seeds have their own kind and may overlap. What the patterns discover is an ``identifier``
    and never overlaps a seed.

    Texts of any length are searched whole, and a null or empty one has no spans. Every input row
    gives one output row, also if ids are null or rows repeat; copies add no support to a pattern.
    Other columns are kept, except one called ``output``. An empty table gives an empty one.
    """
    mentions = materialize(_extract_mentions(documents))
    known = discover_identifiers(documents, mentions, settings)
    judged = Lookup(known, ["instance"]).attach(mentions)
    personal = judged.filter(col("is_seed") | col("score").isNotNull())

    rank = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind"))
    ordered = sort_array(
        collect_list(record(start="start", rank=rank, kind="kind", end="end"))
    )
    spans = transform(
        ordered,
        lambda span: record(kind=span["kind"], start=span["start"], end=span["end"]),
    )
    results = materialize(personal.groupBy("key").agg(spans.alias("result")))
    found = join_result_column(documents, output, document_key(), results)
    return found.withColumn(output, coalesce(output, array()))


def mask_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """The same rows and columns, with a mark such as ``[EMAIL]`` for each span in ``text``.

    Texts without personal data, null ones included, are unchanged.
    """
    spans = get_unused_column_name(documents, "spans")
    found = find_personal_data(documents, settings, spans)
    return found.withColumn("text", mask_spans(col("text"), col(spans))).drop(spans)


def discover_identifiers(
    documents: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Each ``instance`` that fills a trusted pattern, with the best confidence as its ``score``."""
    edges = _build_pattern_graph(documents, mentions, settings)
    known = edges.select("instance", lit(1.0).alias("score")).limit(0)
    if edges.isEmpty():
        return known
    score = when(col("is_seed"), 1.0).otherwise(col("score"))
    for _ in range(settings.iterations):
        support = or_zero(F.sum(score))
        doubt = settings.unknown_weight * (count("*") - support) + 1
        patterns = (
            Lookup(known, ["instance"])
            .attach(edges)
            .groupBy("side", "phrase")
            .agg(
                count(score).alias("known"),
                (F.max("selectivity") * support / (support + doubt)).alias(
                    "confidence"
                ),
            )
            .filter(col("known") >= settings.min_support)
            .filter(F.round("confidence", 9) >= settings.min_confidence)
        )
        filled = Lookup(stored(patterns, "patterns"), ["side", "phrase"]).attach(edges)
        best = filled.groupBy("instance").agg(F.max("confidence").alias("score"))
        known = stored(best.filter(col("score").isNotNull()), "identifiers")
    return known


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """The distinct edges from a pattern (``side`` and ``phrase``) to an ``instance``.

    A pattern's ``selectivity`` is the share of mentions among its different fillers, so copies and
    shared passages count once. It bounds the confidence, so patterns such as ``the _`` are left
    out here.
    """
    keys = ["side", "phrase"]
    filled = mentions.select("instance", "is_seed", inline("patterns"))
    edges = filled.groupBy(*keys, "instance").agg(F.max("is_seed").alias("is_seed"))
    supported = materialize(
        edges.groupBy(*keys)
        .agg(count("*").alias("instances"))
        .filter(col("instances") >= settings.min_support)
    )
    mark = record(start="start", end="end", kind=concat(lit(MARKER_CHAR), "instance"))
    in_order = sort_array(collect_list(mark)).alias("result")
    marks = materialize(mentions.groupBy("key").agg(in_order))

    # More texts can only add ordinary fillers, so a pattern that fails on a sample fails on all.
    probed = _count_fillers(
        documents.sample(PROBE_FRACTION, seed=0), marks, supported.select(*keys)
    )
    at_best = col("instances") / (col("instances") + or_zero(col("ordinary")))
    possible = supported.join(probed, keys, "left").filter(
        at_best >= settings.min_confidence
    )
    possible = materialize(possible.select(*keys, "instances"))

    counts = _count_fillers(documents, marks, possible.select(*keys))
    mentioned = least("instances", "mentioned")
    selectivity = (mentioned / (mentioned + col("ordinary"))).alias("selectivity")
    selective = possible.join(counts, keys).select(*keys, selectivity)
    selective = materialize(
        selective.filter(col("selectivity") >= settings.min_confidence)
    )
    kept = Lookup(selective, keys).attach(edges)
    return stored(kept.filter(col("selectivity").isNotNull()), "pattern-graph")


def _count_fillers(
    documents: DataFrame, marks: DataFrame, patterns: DataFrame
) -> DataFrame:
    """How many different ``mentioned`` instances and ``ordinary`` words fill each given pattern.

    The edge of a text counts as one more ordinary word.
    """
    keys = ["side", "phrase"]
    marked = join_result_column(
        documents.select("doc_id", "text"), "marks", document_key(), marks
    )
    text = mask_spans(
        replace(text_or_empty(), lit(MARKER_CHAR), lit(" ")), col("marks")
    )
    tokens = regexp_extract_all(
        lower(text), lit(f"{WORD_PATTERN}|{MARKER_CHAR}-?[0-9]+"), 0
    )
    shifted = [
        F.slice("token", n + 1, size("token")).alias(f"after_{n}") for n in (1, 2)
    ]
    previous = array_prepend("token", lit(None).cast("string")).alias("previous")
    runs = marked.select(tokens.alias("token"))
    runs = runs.select(inline(arrays_zip(previous, "token", *shifted)))

    one = _hash_phrase(col("token"))
    two = _hash_phrase(col("token"), col("after_1"))
    shapes = [("left", one, "after_1"), ("left", two, "after_2")]
    shapes += [("right", one, "previous"), ("right", two, "previous")]
    cells = [
        cell for side, phrase, filler in shapes for cell in (lit(side), phrase, filler)
    ]
    fillers = runs.select(stack(lit(len(shapes)), *cells).alias(*keys, "filler"))

    mentioned = count_if(col("filler").startswith(MARKER_CHAR))
    counts = mentioned.alias("mentioned"), (count("*") - mentioned).alias("ordinary")
    if Lookup(patterns, keys).is_small:
        return (
            fillers.join(broadcast(patterns), keys)
            .distinct()
            .groupBy(*keys)
            .agg(*counts)
        )
    return fillers.distinct().groupBy(*keys).agg(*counts).join(patterns, keys)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Each seed, and each candidate that overlaps none, with its span and its ``patterns``."""
    in_text = Window.partitionBy("key")
    in_turn = Window.partitionBy("key", "kind").orderBy("turn")
    end = F.sum(col("gap") + col("length")).over(in_turn).cast("int")
    placed = (
        _find_matches(documents)
        .distinct()
        .repartition("key")
        .withColumn("end", end)
        .withColumns({"start": col("end") - col("length"), "is_seed": _is_seed_kind()})
        .filter("is_valid")
    )
    seed_start, seed_end = (
        when(col("is_seed"), col(edge)) for edge in ("start", "end")
    )
    from_left = F.max(seed_end).over(in_text.orderBy("start")) > col("start")
    from_right = F.min(seed_start).over(in_text.orderBy(desc("start"))) < col("end")
    marked = placed.withColumn("overlaps", coalesce(from_left | from_right, lit(False)))
    apart = marked.filter(col("is_seed") | ~col("overlaps"))
    return apart.select(
        "key", "kind", "start", "end", "is_seed", "instance", "patterns"
    )


def _find_matches(documents: DataFrame) -> DataFrame:
    """Every match of every format, with its ``turn`` in the text and the ``gap`` before it."""
    text = text_or_empty()
    searches = [
        record(
            kind=lit(kind),
            found=regexp_extract_all(text, lit(pattern), 0),
            before=split(text, pattern),
        )
        for kind, pattern in {
            **SEED_PATTERNS,
            DISCOVERED_KIND: CANDIDATE_PATTERN,
        }.items()
    ]
    keyed = documents.filter(text.rlike(IDENTIFIER_HINT_PATTERN)).select(
        document_key().alias("key"), "text"
    )
    after = F.slice("before", 2, size("before")).alias("after")
    each = posexplode(arrays_zip("found", "before", after)).alias("turn", "match")
    matches = keyed.select("key", explode_records(*searches)).select(
        "key", "kind", each
    )
    found = col("match.found")
    return matches.filter(found.isNotNull()).select(
        "key",
        "kind",
        "turn",
        length("match.before").alias("gap"),
        length(found).alias("length"),
        _is_valid(col("kind"), found).alias("is_valid"),
        xxhash64(lower(found)).alias("instance"),
        _extract_context_patterns(col("match.before"), col("match.after")).alias(
            "patterns"
        ),
    )


def _is_seed_kind() -> Column:
    return col("kind") != DISCOVERED_KIND


def _is_valid(kind: Column, found: Column) -> Column:
    digits = regexp_replace(found, "[^0-9]", "")
    has_octets = forall(
        split(found, r"\."), lambda part: part.try_cast("double") <= 255
    )
    return (
        when(kind == "ip", has_octets)
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == DISCOVERED_KIND, length(found) >= MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).try_cast("int")

    values = transform(split(reverse(digits), ""), worth)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """The phrases of one and of two words that end just before a match or start just after it."""
    left = _extract_words(F.right(before, lit(CONTEXT_LENGTH)))
    right = _extract_words(F.left(after, lit(CONTEXT_LENGTH)))
    shapes = [("left", left, [-1]), ("left", left, [-2, -1])]
    shapes += [("right", right, [1]), ("right", right, [1, 2])]
    patterns = [
        record(
            side=lit(side),
            phrase=_hash_phrase(*[try_element_at(words, lit(n)) for n in at]),
        )
        for side, words, at in shapes
    ]
    return F.filter(array(*patterns), lambda pattern: pattern["phrase"].isNotNull())


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _hash_phrase(*words: Column) -> Column:
    """A hash of one or two words; null if either is missing."""
    return when(words[0].isNotNull() & words[-1].isNotNull(), xxhash64(*words))
