"""Detect and redact credentials using regex patterns and a compression-based novelty score.

A candidate is a long string that follows a sensitive keyword or has a vendor key prefix, a quoted password, a URL
password, or a private key body. Its novelty is the increase in compressed size when it is appended to its context,
using Zstandard with a dictionary of identifiers. Names and placeholders consist of substrings already in the
dictionary or context, so they compress well. Random keys add as much entropy as their alphabet allows and are
reported. All candidates are masked in the context, because the compressor would otherwise adapt to the alphabet of
nearby keys and cause false negatives.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
)

from voxelmill.llm.tables import broadcast_if_small, store
from voxelmill.llm.texts import (
    map_rows,
    document_id,
    unpack_with_text,
    row_struct,
    document_text,
)

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL = "novel"
PLACEHOLDER = "[REDACTED]"

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
_KIND_ORDER = {kind: index for index, kind in enumerate((*PATTERN_KINDS, NOVEL))}

_CANDIDATE = re.compile(r"(?a)(?<![\w+/-])[\w+/-][\w+/.-]{14,}[\w+/-]={0,2}")
_SENSITIVE_PREFIX = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|private)?key|credential|auth(?:orization)?|bearer"
    r"""|signature|session|cookie|salt)s?(?![a-z])[^\n]{0,24}(?:(?<=[:=(|>])\r?\n[ \t]*["']?)?\Z"""
    r"|://[^\s/:@]+:\Z"
)
_PREFIX_CHARS = 64
_VENDOR_PREFIX = re.compile(
    r"gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|AIza|ASIA|eyJ|npm_|hf_"
)
# These credentials have explicit delimiters, so they can be short, contain any symbol or span multiple lines.
_DELIMITED_PATTERNS = (
    re.compile(
        r"""(?ai)(?:pass(?:word|wd|phrase)?|pwd|secret)["']? *+[:=] *+(["'])((?:(?!\1)[!-~]){12,}+)\1"""
    ),
    re.compile(r"://[^\s/:@]*+:((?:(?![/@])[!-~]){12,}+)@"),
    re.compile(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s|\\[nr])*+(?:[\w-]{1,20}: [^\n]{0,200}+\s++)*+"
        r"((?:[A-Za-z0-9+/]{16,}+(?:\s|\\[nr])++)*[A-Za-z0-9+/]++={0,2})"
    ),
)
_CANDIDATE_LINE = re.compile(r"\S{12,}")
# Checksums and similar tokens are not candidates, but they lower a nearby key's novelty just as other keys do.
_TOKEN_WITH_DIGIT = re.compile(r"(?a)(?<![\w+/-])(?=[\w+/-]*\d)[\w+/-]{16,}")
_MASK = "\0"

# Alphabets already common in the context, each with the compressed bytes per character that a random string adds.
_LOW_ENTROPY_ALPHABETS = (
    (string.ascii_lowercase, 0.73),
    (string.ascii_lowercase + string.digits, 0.88),
)

# Words commonly used in identifiers, paths and placeholders in code and configuration.
COMMON_IDENTIFIERS = """
access account address admin algorithm application argument authentication authorization backend base bearer bucket
buffer builder cache callback certificate change check client column config configuration connection constant
content context controller cookie create credentials current data database decode default delete description
development directory document dummy element enabled encode encryption endpoint environment error event example
exception expired expires expiry factory field file filter format from function generate handler header helper here
host identifier implementation index information initialize input insert instance interface internal invalid item
length list load local location login manager message method model name number object options output parameter parser
password path placeholder policy prefix private process production profile project property provider public query
random read refresh register replace repository request required reset resolver resource response result
sample schema secret security server service session settings signature signing source staging state status storage
store string system table template test timeout token type update user username util validate validation value
variable verify version with write your
""".split()

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


@dataclass
class SecretScanner:
    """Detects secrets in a single text.

    `identifiers` are added to the compression dictionary alongside `COMMON_IDENTIFIERS`. Each candidate is compressed
    after `context_chars` of context from each side, and is reported if it adds at least `min_novelty` times the bytes
    that a random string would.
    """

    identifiers: Sequence[str] = ()
    min_novelty: float = 0.95
    context_chars: int = 512

    def spans(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        """Return each secret's kind, start and exclusive end in code points, sorted by start and then kind.

        An assignment's span covers only its value. With `whole_matches`, it starts at the keyword instead.
        """
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        pattern_spans = [
            (kind, *match.span(0 if whole_matches else match.re.groups))
            for kind, match in matches
        ]
        known_spans = {match.span(match.re.groups) for _, match in matches}
        candidates = set(_find_candidate_spans(text)) - known_spans
        masked = (
            _replace_spans(
                text, candidates | known_spans, lambda length: _MASK * length
            )
            if candidates
            else text
        )
        novel_spans, last_end = [], 0
        for start, end in sorted(candidates, key=lambda span: (span[0], -span[1])):
            if end > last_end and self._is_novel(text, masked, start, end):
                novel_spans.append((NOVEL, start, end))
                last_end = end
        return sorted(
            pattern_spans + novel_spans,
            key=lambda span: (span[1], _KIND_ORDER[span[0]]),
        )

    def novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bytes that `candidate` adds to `context`, relative to what a random string would add.

        Other occurrences of the candidate are removed from the context so that repeated keys are still detected.
        """
        # Prepend common words so the entropy coder sees typical identifier letter frequencies even for short texts.
        baseline = " ".join(COMMON_IDENTIFIERS) + _TOKEN_WITH_DIGIT.sub(
            "", context.replace(candidate, "")
        )
        return (
            self._compressed_size(baseline + candidate)
            - self._compressed_size(baseline)
        ) / _estimate_random_compressed_size(candidate)

    def _is_novel(self, text: str, masked: str, start: int, end: int) -> bool:
        """Check whether any line reaches `min_novelty`. One is enough, since private keys also contain fixed fields."""
        context = (
            masked[end : end + self.context_chars]
            + masked[max(0, start - self.context_chars) : start]
        )
        lines = _CANDIDATE_LINE.finditer(text, start, end)
        return any(
            self.novelty(line[0], context.replace(_MASK, "")) >= self.min_novelty
            for line in lines
        )

    def _compressed_size(self, text: str) -> int:
        # Zstandard does not search for matches in the last few bytes, so pad to keep the candidate out of them.
        return len(self._compressor.compress(text.encode() + b"\n" * 16))

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        case_variants = [
            "_".join(map(case_fn, COMMON_IDENTIFIERS))
            for case_fn in (str.upper, str.capitalize)
        ]
        content = " ".join([*self.identifiers, *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # Require four-character matches, since three-character matches occur by chance even in random keys.
        params = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=4096, min_match=4
        )
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def corpus_identifiers(docs: DataFrame, limit: int = 2000) -> list[str]:
    """Return the top `limit` camelCase and snake_case identifiers by document frequency (minimum two documents).

    Only identifiers made of words qualify, which keeps frequently copied random keys out of the dictionary.
    """
    pattern = r"\b[A-Za-z][a-z]{1,15}+(?:(?:_[a-z]|[A-Z])[a-z]{2,15}+){1,5}\b"
    names = docs.select(
        explode(
            array_distinct(regexp_extract_all(document_text(), lit(pattern), 0))
        ).alias("name")
    )
    top_names = (
        names.groupBy("name")
        .count()
        .where(col("count") > 1)
        .orderBy(desc("count"), "name")
        .limit(limit)
    )
    return [row.name for row in top_names.collect()]


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    *,
    whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each input row, including duplicates. Empty input returns no rows.

    Null or empty text has no spans, and long texts are not truncated. Spans of different kinds may overlap, and spans
    with the same start are sorted by kind. Other columns are ignored regardless of name. The default scanner uses the
    identifiers found in `docs`. With `whole_matches`, an assignment's span includes its keyword.
    """
    scanner = scanner or SecretScanner(corpus_identifiers(docs))
    return map_rows(
        docs,
        [document_id()],
        [document_text()],
        lambda text: (scanner.spans(text, whole_matches),),
        _SPANS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return all rows of `docs`, replacing each `find_secrets` span or group of overlapping spans with a placeholder.

    Cleaning can remove the keyword that identifies a secret while leaving its value. If `docs` was derived from
    `originals`, each line of a secret found in an original is therefore also redacted from rows with the same id.
    Null ids match each other. Null texts and all other columns, regardless of name, are left unchanged.
    """
    scanner = scanner or SecretScanner(
        corpus_identifiers(docs if originals is None else originals)
    )

    def redact(text: str, known_secrets: str | None) -> tuple[str | None]:
        spans = [span[1:] for span in scanner.spans(text)] + (
            _find_occurrences(known_secrets.split(), text) if known_secrets else []
        )
        return (_replace_spans(text, spans, lambda _: PLACEHOLDER) if spans else None,)

    texts = docs.select(row_struct(), document_id(), document_text().alias("text"))
    if originals is None:
        texts = texts.withColumn("known", lit(""))
    else:
        texts = texts.join(
            _known_secrets(originals, scanner),
            col("doc_id").eqNullSafe(col("of_doc")),
            "left",
        )
    return unpack_with_text(
        map_rows(texts, ["row"], ["text", "known"], redact, "redacted string"),
        col("redacted"),
    )


def _known_secrets(originals: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return a space-separated string of distinct secrets for each document id that has any."""

    def extract_secrets(text: str) -> tuple[list[str]]:
        return ([text[start:end] for _, start, end in scanner.spans(text)],)

    scanned = map_rows(
        originals,
        [document_id().alias("of_doc")],
        [document_text()],
        extract_secrets,
        "secrets array<string>",
    )
    exploded = scanned.select("of_doc", explode("secrets").alias("secret"))
    secrets_by_doc = exploded.groupBy("of_doc").agg(
        concat_ws(" ", collect_set("secret")).alias("known")
    )
    return broadcast_if_small(
        store(secrets_by_doc, "secrets"), row_bytes=64 + octet_length("known")
    )


def _find_occurrences(substrings: Sequence[str], text: str) -> list[tuple[int, int]]:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for substring in substrings:
        automaton.add_word(substring)
    automaton.make_automaton()
    return [
        (last_index + 1 - length, last_index + 1)
        for last_index, length in automaton.iter(text)
    ]


def _replace_spans(
    text: str, spans: Iterable[tuple[int, int]], replacement_fn: Callable[[int], str]
) -> str:
    """Merge overlapping spans and replace each merged span in `text` with `replacement_fn(length)`."""
    merged_spans = []
    for start, end in sorted(spans):
        if merged_spans and start < merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    parts, offset = [], 0
    for start, end in merged_spans:
        parts += [text[offset:start], replacement_fn(end - start)]
        offset = end
    return "".join(parts) + text[offset:]


def _estimate_random_compressed_size(candidate: str) -> float:
    """Estimate the minimum compressed bytes added by a random string with the same length and alphabet.

    Entropy coding also shrinks long random strings, so characters after the first 16 count only for their entropy.
    """
    bytes_per_char = next(
        (
            rate
            for alphabet, rate in _LOW_ENTROPY_ALPHABETS
            if not candidate.strip(alphabet)
        ),
        1,
    )
    entropy_bits = 6 if candidate.strip(string.hexdigits) else 4
    return min(
        bytes_per_char * len(candidate), 16 + (len(candidate) - 16) * entropy_bits / 8
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        if _VENDOR_PREFIX.match(match[0]) or _SENSITIVE_PREFIX.search(
            text, max(0, start - _PREFIX_CHARS), start
        ):
            yield match.span()
    for pattern in _DELIMITED_PATTERNS:
        yield from (match.span(pattern.groups) for match in pattern.finditer(text))
