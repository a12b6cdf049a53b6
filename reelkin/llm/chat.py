"""Format conversations as losslessly parseable training text, with a loss mask over the assistant's messages.

A message containing the template's delimiters could inject a fake turn. To prevent this, each turn is rendered,
parsed and compared with its source, with progressively stricter escaping until it round-trips. Everything is
implemented in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    inline,
    instr,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from reelkin.llm.corpus import sanitize_text
from reelkin.operators.ranking import with_running_totals
from reelkin.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

SEGMENT_CHARS = 1 << 20
SEGMENT_TURNS = 256
TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template with the grammar ``(opening role separator text closing "\n")*``.

    A backslash escapes the next character. A marker is escaped by inserting a backslash after its first character,
    as in ``<\/turn>``, so an unescaped marker in formatted text always comes from the template.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps_itself:
                raise ValueError(
                    f"a marker needs two characters, no backslash, and can't overlap itself: {marker!r}"
                )

    def render(self, turn: Column) -> Column:
        """Render one escaped ``(role, text)`` struct as formatted text."""
        parts = (
            self.opening,
            turn["role"],
            self.separator,
            turn["text"],
            self.closing + "\n",
        )
        return concat(*map(lit, parts))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs.

        Each opening marker starts a turn. Its role ends at the first separator and its text at the next closing marker.
        """

        def parse_turn(chunk: Column) -> Column:
            after_role = substring(
                chunk,
                instr(chunk, self.separator) + len(self.separator),
                octet_length(chunk),
            )
            role = substring_index(chunk, self.separator, 1)
            text = substring_index(after_role, self.closing, 1)
            return _turn_struct(unescape(role), unescape(text))

        return transform(
            F.filter(split(formatted, re.escape(self.opening)), lambda _, i: i > 0),
            parse_turn,
        )

    def escape(self, role: Column, text: Column) -> Column:
        """Return ``(role, text)`` with the least escaping that round-trips: none, backslashes only, or backslashes
        and markers. If no variant round-trips, the markers conflict with each other and the job fails.
        """
        escaped_role, escaped_text = (
            replace(part, lit("\\"), lit("\\\\")) for part in (role, text)
        )
        variants = (
            _turn_struct(role, text),
            _turn_struct(escaped_role, escaped_text),
            _turn_struct(
                _escape_markers(
                    escaped_role, self.opening, self.separator, self.closing
                ),
                _escape_markers(escaped_text, self.opening, self.closing),
            ),
        )
        valid_variants = (
            when(self.parse(self.render(turn)) == array(variants[0]), turn)
            for turn in variants
        )
        return coalesce(
            *valid_variants, raise_error(f"no escaping lets {self} read a turn back")
        )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, whole, formatted, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each message from one of the
    ``trained_roles``. A conversation normally produces one row with ``whole`` set to true. One that exceeds
    ``segment_chars`` characters or ``SEGMENT_TURNS`` turns is split at turn boundaries into segments of about that
    size. Concatenating them in ``segment`` order gives the full formatted text.

    Every input row is a turn, including duplicates. Turns are ordered by ``turn``, nulls last, with ties broken by
    escaped role and text. A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    turn_size = greatest(
        F.length("text"), lit(max(segment_chars // SEGMENT_TURNS, 1))
    ).cast("long")
    conv_sizes = conversations.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(turn_size).alias("load")
    )
    long_convs, metrics = materialize_with_metrics(
        conv_sizes.filter(col("load") > segment_chars), n_rows=count("*")
    )

    def escape_turns(df: DataFrame) -> DataFrame:
        role_and_text = inline(
            array(template.escape(sanitize_text("role"), sanitize_text("text")))
        )
        return df.select(
            "conv_id", col("turn").isNull().alias("unnumbered"), "turn", role_and_text
        )

    def build_segments(df: DataFrame, segment: Column, whole: bool) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct(*TURN_ORDER))).alias("turns")
        segments = df.groupBy("conv_id", segment.cast("long").alias("segment")).agg(
            sorted_turns
        )
        formatted = array_join(transform("turns", template.render), "").alias(
            "formatted"
        )
        spans = _loss_spans(col("turns"), template, trained_roles).alias("loss_spans")
        return segments.select(
            "conv_id", "segment", lit(whole).alias("whole"), formatted, spans
        )

    if not metrics["n_rows"]:
        release(long_convs)
        return build_segments(escape_turns(conversations), lit(0), whole=True)
    turns = conversations.select("conv_id", "turn", "role", "text")
    long_convs = broadcast_if_small(long_convs, metrics["n_rows"])
    join_condition = expr("conv_id <=> long_id")
    long_conv_turns = escape_turns(turns.join(long_convs, join_condition, "semi"))
    # Materialized row IDs act as a tiebreaker, so range partitioning can split a run of duplicate rows.
    with_row_ids = materialize(
        long_conv_turns.withColumn("row", monotonically_increasing_id())
    )
    with_totals = with_running_totals(
        with_row_ids, [*TURN_ORDER, "row"], ["conv_id"], reached=turn_size
    )
    release(with_row_ids)
    short_convs = build_segments(
        escape_turns(turns.join(long_convs, join_condition, "anti")), lit(0), whole=True
    )
    return short_convs.union(
        build_segments(
            with_totals,
            floor((col("reached") - turn_size) / segment_chars),
            whole=False,
        )
    )


def unescape(text: Column) -> Column:
    """Remove backslash escaping from a role or text."""
    return regexp_replace(text, r"(?s)\\(.?)", "$1")


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")


def compute_conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    r"""Parse formatted conversations and compute digests for validation against the source.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. ``turns_sha256`` hashes
    ``role \n text \n`` concatenated over all turns. Partial SHA-256 digests can't be merged, so unlike formatting,
    this check requires each conversation's text to fit in a single task's memory.
    """
    parsed = segments.withColumn("turns", template.parse(col("formatted")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    transcripts = parsed.withColumns(
        {
            "n_turns": size("turns").cast("long"),
            "formatted_chars": F.length("formatted").cast("long"),
            "transcript": array_join(lines, ""),
            "loss": extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    reassembled = (
        transcripts.filter("NOT whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            sort_array(collect_list(struct("segment", "transcript", "loss"))).alias(
                "parts"
            ),
        )
        .withColumns(
            {name: array_join(f"parts.{name}", "") for name in ("transcript", "loss")}
        )
        .drop("parts")
    )
    return reassembled.union(
        transcripts.filter("whole").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_markers(text: Column, *markers: str) -> Column:
    first_char_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return regexp_replace(text, first_char_pattern, r"$0\\")


def _loss_spans(
    turns: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc["place"]
            + F.length(turn["role"])
            + len(template.opening + template.separator)
        )
        span = struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        is_trained_role = turn["role"].isin(*trained_roles)
        spans = when(is_trained_role, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (start + span["length"] + len(template.closing) + 1).alias("place"),
            spans.alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        turns, struct(lit(0).alias("place"), empty_spans.alias("spans")), add_turn
    )["spans"]
