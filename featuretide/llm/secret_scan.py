"""Secret detection based on compressibility.

Keys in well-known formats are matched by regex. Any other string in a sensitive context is
compressed after its surrounding text, using a zstandard dictionary trained on the corpus's own
identifiers. Names and placeholders repeat existing content and add few bytes, while a random
secret adds as many as any random string with the same alphabet and length.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from statistics import fmean
from string import ascii_letters, ascii_lowercase, digits

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode, lit, regexp_extract_all

from featuretide.llm.batches import map_rows
from featuretide.llm.documents import text_or_empty

# Well-known secret formats, as kind -> (pattern, minimum length of the captured group).
SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KNOWN_KINDS = tuple(SECRET_FORMATS)
NOVEL_KIND = "novel"

# Keywords that suggest a nearby secret, and the prefix before a password in a URL.
SENSITIVE_KEYWORD_PATTERN = re.compile(
    r"(?ai)auth(?!or\b|ors\b)|bearer|credential|key|pass(?:word|wd|phrase)|pwd|secret|signature"
    r"|token|://[^\s/:@]{1,64}:"
)
SECRET_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# A keyword followed by an assignment refers to the value after it, not the one before it.
ASSIGNMENT_PATTERN = re.compile(r"""["']? *[:=]""")

# An armoured block (e.g. a PEM key) with its label, and a line with its indentation or list dash.
ARMOURED_BLOCK_PATTERN = re.compile(
    r"(?s)----[- ]BEGIN ([A-Z0-9 ]++)----.*?(?=----[- ](?:END|BEGIN) |\Z)"
)
LINE_PATTERN = re.compile(r"(?m)^([ \t]*+(?:- )?)\S.*")

# A literal or escaped line break, followed by a string that is alone on the next line.
CONTINUATION_LINE_PATTERN = re.compile(
    rf"""(\r?\n[ \t]*+|\\(?=n{SECRET_CHAR_PATTERN}))(?!---)({SECRET_CHAR_PATTERN}++={{0,2}})"""
    r"""(?=["']|[ \t]*+(?:\r?\n|\\n|\Z))"""
)

# Multi-word identifiers in snake, kebab or camel case. Random secrets do not match, so they
# stay out of the dictionary no matter how often they are duplicated.
IDENTIFIER_PATTERN = (
    r"(?<![\w-])(?:[A-Za-z]{2,24}+(?:[_-][A-Za-z]{2,24}+){1,8}+(?<=[a-z]{2}|[A-Z]{2})"
    r"|[A-Za-z][a-z]{1,24}+(?:[A-Z][a-z]{2,24}+){1,8}+)(?![\w-])"
)

# Words commonly used in identifiers and placeholders.
CODE_WORDS = """access account address admin api application auth authorization base bearer buffer
    build cache callback certificate change check client config configuration connection content
    context create credentials current data database default development dummy enabled encoding
    endpoint environment error example expiration factory field file format from generate get
    handler header here host id index input insert item key length list load local manager message
    method mock name number object options output parameter password path placeholder private
    production provider public read refresh replace request response result sample secret server
    service session set settings signature source storage store string test timeout token type
    update url user validate value variable version with your""".split()

DICTIONARY_BYTES = 2**17
IDENTIFIERS_PER_SAMPLE = 8

# Avoid optimal parsing and short matches, which make a string's cost vary by several bytes.
COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_LAZY2, min_match=4, search_log=6, window_log=18
)

# Padding with typical letter frequencies. Without it, short inputs are stored uncompressed.
COMPRESSION_PADDING = "".join(random.Random(0).choices(" ".join(CODE_WORDS), k=2048))

# Common secret alphabets, smallest first. All-uppercase strings are scored in lowercase.
ALPHABETS = (
    digits,
    digits + "abcdef",
    ascii_lowercase,
    ascii_lowercase + "234567",
    ascii_lowercase + digits,
    ascii_letters,
    ascii_letters + digits,
)

# Minimum number of random characters compressed to estimate the baseline cost.
RANDOM_BASELINE_CHARS = 256


@dataclass(frozen=True)
class ScanSettings:
    """Settings for candidate selection, context size and the incompressibility threshold.

    A candidate has at least ``min_length`` characters. It is either inside an armoured or indented
    block opened by a sensitive keyword, or within ``reach`` characters of a keyword or another
    candidate. Whitespace, including line breaks, does not count towards ``reach``. A bare number
    must be near the keyword itself, since ordinary numbers compress no better than secret ones.

    A candidate is compressed after ``context`` characters from each side. It is reported if it
    adds at least ``min_share_of_random`` of the bytes that a random string with the same alphabet
    and length would add. The dictionary is trained on the top ``identifiers`` identifiers by
    document frequency.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 512
    min_share_of_random: float = 0.85
    identifiers: int = 8192


class SecretScanner:
    """Scans individual texts for secrets using a trained compression dictionary."""

    def __init__(
        self, dictionary: bytes, settings: ScanSettings = ScanSettings()
    ) -> None:
        self._dictionary = dictionary
        self._settings = settings
        self._compressor: zstandard.ZstdCompressor | None = None
        min_unpadded_length = max(settings.min_length - 2, 1)
        self._string = re.compile(
            rf"(?<!{SECRET_CHAR_PATTERN}){SECRET_CHAR_PATTERN}{{{min_unpadded_length},}}+={{0,2}}"
        )
        self._short_gap = re.compile(rf"\s*+(?:\S\s*+){{0,{settings.reach}}}")

    def spans(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return ``(kind, start, end, novelty)`` per secret. Novelty is None for known formats."""
        known_spans = [
            (kind, *match.span(), None)
            for kind, (pattern, min_length) in SECRET_FORMATS.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        known_spans.sort(key=lambda span: span[1])
        starts = [start for _, start, _, _ in known_spans]
        max_ends = [0, *accumulate((end for _, _, end, _ in known_spans), max)]

        def is_uncovered(start: int, end: int) -> bool:
            return max_ends[bisect_right(starts, start)] < end

        scored_spans = [
            (NOVEL_KIND, start, end, self.novelty(text, start, end))
            for start, end in self._candidates(text)
            if is_uncovered(start, end)
        ]
        novel_spans = [
            span
            for span in scored_spans
            if span[3] >= self._settings.min_share_of_random
        ]
        continuation_spans = [
            (NOVEL_KIND, *continuation, novelty)
            for _, start, end, novelty in novel_spans
            if (continuation := self._remainder(text, start, end))
            and is_uncovered(*continuation)
        ]
        return sorted(
            known_spans + novel_spans + continuation_spans, key=lambda span: span[1]
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes a span adds to its context, relative to a random baseline.

        The baseline is capped at one byte per character, the uncompressed size. Joined words
        always use that cap, because unknown words cost as much as random letters. Other
        occurrences of the span are removed from the context, so a repeated secret is still found.
        An all-uppercase span is scored in lowercase, since its case carries no information.
        """
        candidate, context_chars = text[start:end], self._settings.context
        context = (
            text[end : end + context_chars]
            + text[max(start - context_chars, 0) : start]
        )
        context = context.replace(candidate, "")
        if candidate.isupper():
            candidate, context = candidate.lower(), context.lower()
        context_bytes = self._compressed(context)
        baseline_bytes = len(candidate)
        if not self._is_joined_words(candidate):
            mean_random_bytes = fmean(
                self._compressed(context + baseline)
                for baseline in _generate_random_baselines(candidate)
            )
            baseline_bytes = min(
                max(mean_random_bytes - context_bytes, 1), baseline_bytes
            )
        return (self._compressed(context + candidate) - context_bytes) / baseline_bytes

    def _is_joined_words(self, candidate: str) -> bool:
        """Check if the parts are short words or numbers of varying length, unlike a key's groups."""
        parts = re.findall("[A-Za-z0-9]+", candidate)
        lengths = set(map(len, parts))
        are_words = all(part.isalpha() or part.isdigit() for part in parts)
        return (
            are_words and len(lengths) > 1 and max(lengths) < self._settings.min_length
        )

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of long strings linked to a sensitive span by a chain of short gaps."""
        string_spans = [
            (*match.span(), False)
            for match in self._string.finditer(text)
            if len(match[0]) >= self._settings.min_length
        ]
        if not string_spans:
            return
        sensitive_spans = sorted((*span, True) for span in _find_sensitive_spans(text))
        starts = [start for start, _, _ in sensitive_spans]
        max_ends = list(accumulate((end for _, end, _ in sensitive_spans), max))

        def is_unrelated_number(start: int, end: int) -> bool:
            index = bisect_right(starts, start)
            if not text[start:end].isdigit() or (
                index and self._is_near(text, max_ends[index - 1], start)
            ):
                return False
            precedes_sensitive_span = index < len(starts) and self._is_near(
                text, end, starts[index]
            )
            return not precedes_sensitive_span or bool(
                ASSIGNMENT_PATTERN.match(text, max_ends[index])
            )

        pending, in_context, max_end = [], False, 0
        for start, end, is_sensitive in sorted(string_spans + sensitive_spans):
            if not self._is_near(text, max_end, start):
                pending, in_context = [], False
            in_context = in_context or is_sensitive
            max_end = max(max_end, end)
            if not is_sensitive and not is_unrelated_number(start, end):
                pending.append((start, end))
            if in_context:
                yield from pending
                pending = []

    def _is_near(self, text: str, end: int, start: int) -> bool:
        return start <= end or bool(self._short_gap.fullmatch(text, end, start))

    def _remainder(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """Return the span of a wrapped secret's last line, if it is next and too short to score."""
        line = CONTINUATION_LINE_PATTERN.match(text, end)
        if (
            line
            and len(line[2]) < self._settings.min_length
            and text.endswith(line[1], 0, start)
        ):
            return line.span(2)
        return None

    def _compressed(self, text: str) -> int:
        if self._compressor is None:
            self._compressor = zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(self._dictionary),
                compression_params=zstandard.ZstdCompressionParameters(
                    **COMPRESSION_PARAMS
                ),
            )
        return len(self._compressor.compress(f"{text}\n{COMPRESSION_PADDING}".encode()))


def find_secrets(
    documents: DataFrame,
    settings: ScanSettings = ScanSettings(),
    output_col: str = "spans",
) -> DataFrame:
    """Add a column with each document's secret spans, ordered by start and then by kind.

    Spans in a known format have that format's kind and may overlap. An incompressible string not
    covered by any of them has the kind ``novel`` and a ``novelty`` score.

    Texts are scanned in full, and null or empty texts have no spans. Every input row produces one
    output row, including null ids and duplicate rows. Other columns are preserved, but an existing
    ``output_col`` is replaced. Empty input returns an empty DataFrame.
    """
    dictionary = train_dictionary(
        find_common_identifiers(documents, settings.identifiers)
    )
    spans_schema = "array<struct<kind: string, start: int, end: int, novelty: double>>"
    return documents.withColumn(
        output_col,
        map_rows(
            SecretScanner(dictionary, settings).spans, spans_schema, text_or_empty()
        ),
    )


def find_common_identifiers(documents: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` identifiers by document frequency, breaking ties alphabetically."""
    identifiers = array_distinct(
        regexp_extract_all(text_or_empty(), lit(IDENTIFIER_PATTERN), 0)
    )
    counts = (
        documents.select(explode(identifiers).alias("name")).groupBy("name").count()
    )
    return [name for name, _ in counts.orderBy(desc("count"), "name").take(limit)]


def train_dictionary(identifiers: Sequence[str]) -> bytes:
    """Train a zstandard dictionary on the identifiers plus synthetic names in common case styles."""
    rng = random.Random(0)
    names = list(identifiers)
    for _ in range(16 * len(CODE_WORDS)):
        first, *rest = words = rng.sample(CODE_WORDS, 3)
        camel_case = first + "".join(map(str.title, rest))
        names += ["_".join(words), "-".join(words), "_".join(words).upper(), camel_case]
    rng.shuffle(names)
    starts = range(0, len(names), IDENTIFIERS_PER_SAMPLE)
    samples = [
        " ".join(names[start : start + IDENTIFIERS_PER_SAMPLE]).encode()
        for start in starts
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=6, steps=1
    ).as_bytes()


def _generate_random_baselines(candidate: str) -> list[str]:
    """Generate random strings matching the candidate's alphabet and letter and digit positions."""
    used_chars = set(filter(str.isalnum, candidate))
    rng = random.Random(0)
    alphabet = next(
        (charset for charset in ALPHABETS if used_chars <= set(charset)), ALPHABETS[-1]
    )

    def sample_evenly(characters: list[str]) -> Iterator[str]:
        while True:
            yield from rng.sample(4 * characters, 4 * len(characters))

    samplers = {}
    for is_in_class in (str.isalpha, str.isdigit):
        class_chars = list(filter(is_in_class, alphabet))
        samplers |= dict.fromkeys(class_chars, sample_evenly(class_chars))
    default_sampler = sample_evenly(sorted({*alphabet, *candidate}))
    position_samplers = [
        samplers.get(character, default_sampler) for character in candidate
    ]
    return [
        "".join(map(next, position_samplers))
        for _ in range(ceil(RANDOM_BASELINE_CHARS / len(candidate)))
    ]


def _find_sensitive_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of sensitive keywords, blocks labelled with one, and lines indented under one."""
    yield from (keyword.span() for keyword in SENSITIVE_KEYWORD_PATTERN.finditer(text))
    yield from (
        block.span()
        for block in ARMOURED_BLOCK_PATTERN.finditer(text)
        if SENSITIVE_KEYWORD_PATTERN.search(block[1])
    )
    block_indent = None
    for line in LINE_PATTERN.finditer(text):
        if block_indent is not None and len(line[1]) > block_indent:
            yield line.span()
        else:
            block_indent = (
                len(line[1]) if SENSITIVE_KEYWORD_PATTERN.search(line[0]) else None
            )
