"""Find and redact secrets within each row, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import document_id, let, prefix_scan, text_or_empty
from firmlake.llm.randomness import RandomnessModel

MASK = "[REDACTED]"
RANDOM = "random"

# Maps each kind to a regex whose match ends with the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# A long token is a secret if its log-likelihood ratio meets the total and per-character thresholds.
_TOKEN = r"([A-Za-z0-9+/_-]{16,})"
_MIN_NATS = 8
_MIN_NATS_PER_CHARACTER = 0.25


def find_secret_spans(
    text: Column, model: RandomnessModel, with_names: bool = False
) -> Column:
    """Return an array of each secret's `start`, `end` and `kind`, sorted by start and then kind.

    Offsets are zero-based code point positions, and `end` is exclusive. Kinds sort in
    `SECRET_PATTERNS` order, followed by `random` for tokens flagged by the model. Spans of
    different kinds may overlap. An assignment's span covers only its value, or the whole match
    from the variable name onwards if `with_names` is set.
    """

    def is_random(token: Column) -> Column:
        threshold = F.greatest(
            F.lit(_MIN_NATS), F.length(token) * _MIN_NATS_PER_CHARACTER
        )
        return model.log_ratio(token) >= threshold

    def has_min_length(min_length: int) -> Callable[[Column], Column]:
        return lambda token: F.length(token) >= min_length

    rules = {
        kind: (pattern, has_min_length(length))
        for kind, (pattern, length) in SECRET_PATTERNS.items()
    }
    rules[RANDOM] = (_TOKEN, is_random)
    spans_per_rule = [
        _find_match_spans(text, rank, kind, *rule, with_names)
        for rank, (kind, rule) in enumerate(rules.items())
    ]
    return F.transform(
        F.sort_array(F.concat(*spans_per_rule)), lambda span: span.dropFields("rank")
    )


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    is_secret: Callable[[Column], Column],
    whole_match: bool,
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches whose token satisfies `is_secret`.

    Spark does not return match offsets. For the few texts that contain a secret, each match is
    extracted again with the text preceding it, and a cumulative sum of lengths gives the offsets.
    """
    segments = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?{pattern}"), 0)
    end_offsets = prefix_scan(
        F.transform(segments, lambda segment: F.length(segment)), lambda a, b: a + b
    )

    def build_span(matched_text: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(matched_text),
            "rank": rank,
            "end": end,
            "kind": kind,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def locate_secrets(tokens: Column) -> Column:
        matches = (
            F.regexp_extract_all(text, F.lit(pattern), 0) if whole_match else tokens
        )
        candidates = F.zip_with(matches, end_offsets, build_span)
        spans = F.zip_with(
            tokens, candidates, lambda token, span: F.when(is_secret(token), span)
        )
        return F.when(F.exists(tokens, is_secret), F.array_compact(spans)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 1), locate_secrets)


def find_secrets(
    documents: DataFrame, model: RandomnessModel, with_names: bool = False
) -> DataFrame:
    """Apply `find_secret_spans` to each full text and return `doc_id` and `spans`, with no shuffle.

    Null or empty text yields an empty array, and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    # A generator prevents downstream expressions on the spans from re-evaluating the scan.
    spans = F.explode(
        F.array(
            find_secret_spans(F.make_valid_utf8(text_or_empty()), model, with_names)
        )
    )
    return documents.select(document_id(), spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, mask: str = MASK
) -> DataFrame:
    """Return all documents with each secret, or run of overlapping secrets, replaced by `mask`.

    Null text and text without secrets are unchanged. If `n_chars` is present, it is recomputed for
    redacted rows. All other columns and duplicate rows are preserved.
    """
    text = F.make_valid_utf8(text_or_empty())
    masked = let(
        find_secret_spans(text, model),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
    )
    rows = documents.select(
        F.struct("*").alias("row"), F.explode(F.array(masked)).alias("masked")
    )
    updates = {"text": F.col("masked"), "n_chars": F.length("masked")}
    columns = {name: F.col("row")[name] for name in documents.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = F.coalesce(updates[name], columns[name])
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with `mask`, slicing in UTF-32 because indexing UTF-8 takes a linear scan."""

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32"
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            start = span["start"]
            return F.when(
                start >= prev_end, F.concat(slice_text(prev_end, start), F.lit(mask))
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32_bytes, max_ends)
        ),
    )
