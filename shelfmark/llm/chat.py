"""Chat formatting with round-trip validation: rendered text must parse back to the source turns.

    conversation = begin turn*
    turn         = opening text closing | role_mark role text_mark text end_mark

A rendered text or role must not contain a control string, and `&#N;` encodes code point N.
Each turn is first rendered unescaped and parsed back. Only if that round trip fails is it escaped,
first minimally and then fully, so ordinary text reaches the model unchanged. Implemented entirely
with column expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import bind_once
from shelfmark.llm.arrays import cumulative_sums
from shelfmark.llm.documents import text_or_empty
from shelfmark.operators.joins import lookup, anti_join
from shelfmark.operators.numbering import row_number_per_group
from shelfmark.operators.selection import union_by_name
from shelfmark.runtime import materialize_and_measure

_ESCAPE_CHAR = "&"
_ESCAPE_ALPHABET = set("&#;0123456789")
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control strings. `roles` lists (role, opening, closing); other roles render by name."""

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    role_mark: str = "[ROLE]"
    text_mark: str = "[TEXT]"
    end_mark: str = "[/ROLE]"

    def __post_init__(self) -> None:
        for control in self.controls:
            if not control or control[0] in _ESCAPE_ALPHABET:
                raise ValueError(
                    f"{control!r} is empty or starts like part of an escape."
                )
            if any(control != other and control in other for other in self.controls):
                raise ValueError(f"{control!r} lies within another control string.")
        openings = [self.role_mark, *(opening for _, opening, _ in self.roles)]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening of its own.")

    @property
    def controls(self) -> list[str]:
        """All distinct control strings."""
        delimiters = [delimiter for _, *pair in self.roles for delimiter in pair]
        return sorted(
            {self.begin, *delimiters, self.role_mark, self.text_mark, self.end_mark}
        )

    def render(self, turn: Column) -> Column:
        """Render a turn as `head`, `body` and `tail`, with the least escaping that round-trips."""

        def try_render(escape: Callable[[Column], Column]) -> Column:
            return bind_once(
                self._layout(turn["role"], escape(turn["role"]), escape(turn["text"])),
                lambda rendered: F.when(
                    self.parse(self.join(F.array(rendered))) == F.array(turn), rendered
                ),
            )

        escape_levels = [lambda text: text, self._escape_controls, self._escape_fully]
        return F.coalesce(*map(try_render, escape_levels))

    def join(self, rendered_turns: Column) -> Column:
        """Concatenate an array of rendered turns into the conversation text."""
        turns = F.transform(
            rendered_turns, lambda t: F.concat(t["head"], t["body"], t["tail"])
        )
        return F.concat(F.lit(self.begin), F.array_join(turns, ""))

    def parse(self, text: Column) -> Column:
        """Parse a conversation into (role, text) turns; null unless it fully matches the grammar."""

        def parse_turns(turns: Column) -> Column:
            is_full_match = F.concat(F.lit(self.begin), F.array_join(turns, "")) == text
            return F.when(is_full_match, F.transform(turns, self._parse_turn))

        return bind_once(
            F.regexp_extract_all(text, F.lit(self._turn_pattern), 0), parse_turns
        )

    def unescape(self, text: Column) -> Column:
        """Decode escape sequences to recover the original text."""
        for character in [*self._leads, _ESCAPE_CHAR]:
            text = F.replace(text, F.lit(_char_reference(character)), F.lit(character))
        return text

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    @property
    def _control_pattern(self) -> str:
        return "|".join(map(_regex_escape, self.controls))

    @property
    def _turn_pattern(self) -> str:
        plain_pattern = f"[^{_regex_escape(''.join(self._leads))}]++"
        field_pattern = f"(?:{plain_pattern}|(?!{self._control_pattern}).)*+"
        turn_formats = [delimiters for _, *delimiters in self.roles]
        turn_formats.append([self.role_mark, self.text_mark, self.end_mark])
        return "(?s)" + "|".join(
            field_pattern.join(map(_regex_escape, delimiters))
            for delimiters in turn_formats
        )

    def _layout(self, role: Column, escaped_role: Column, body: Column) -> Column:
        head = F.concat(F.lit(self.role_mark), escaped_role, F.lit(self.text_mark))
        tail = F.lit(self.end_mark)
        for name, opening, closing in self.roles:
            head = F.when(role == name, opening).otherwise(head)
            tail = F.when(role == name, closing).otherwise(tail)
        return F.struct(head.alias("head"), body.alias("body"), tail.alias("tail"))

    def _parse_turn(self, turn: Column) -> Column:
        def parse_fields(fields: Column) -> Column:
            role = self.unescape(fields[1])
            for name, opening, _ in self.roles:
                role = F.when(turn.startswith(opening), name).otherwise(role)
            text = self.unescape(F.element_at(fields, -2))
            return F.struct(role.alias("role"), text.alias("text"))

        return bind_once(F.split(turn, self._control_pattern), parse_fields)

    def _escape_controls(self, text: Column) -> Column:
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(_char_reference(control[0]) + control[1:])
            )
        return text

    def _escape_fully(self, text: Column) -> Column:
        """Escape `&` and any character that could start a control string. Always round-trips."""
        for character in [_ESCAPE_CHAR, *self._leads]:
            text = F.replace(text, F.lit(character), F.lit(_char_reference(character)))
        return text


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training examples.

    Returns `conv_id`, `part`, `n_parts`, `text` and `loss_spans`: the `start` and `end` offsets (in
    code points, end exclusive) of each message from `loss_role`. Conversations with more than
    `turns_per_part` rows are split into multiple parts to bound per-task memory.

    Null text and role are treated as empty. Rows with a null `turn` sort last, ties are broken by
    role and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    rendered_dfs = [
        _render_parts(df, template, loss_role)
        for df in _split_into_parts(normalized_df, turns_per_part)
    ]
    return union_by_name(rendered_dfs)


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the unescaped, concatenated text covered by a formatted example's loss mask."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> list[DataFrame]:
    """Add `part` and `n_parts` columns. Only oversized conversations need row numbering."""
    part_counts_df = turns_df.groupBy("conversation").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    oversized = materialize_and_measure(part_counts_df.where(F.col("n_parts") > 1))
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "n_parts": F.lit(1).cast("long"),
    }
    if not oversized.row_count:
        return [turns_df.withColumns(single_part_columns)]
    oversized_turns_df = lookup(turns_df, oversized.join_side, "conversation", "inner")
    numbered_df = row_number_per_group(
        oversized_turns_df, "conversation", _TURN_SORT_COLUMNS, "place"
    )
    return [
        anti_join(turns_df, oversized.join_side, "conversation").withColumns(
            single_part_columns
        ),
        numbered_df.withColumn("part", F.floor(F.col("place") / turns_per_part)),
    ]


def _render_parts(
    turns_df: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS)))
    source_turns = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    parts_df = (
        turns_df.groupBy("conversation", "part", "n_parts")
        .agg(source_turns.alias("source"))
        .withColumn("rendered", F.transform("source", template.render))
        .withColumn("text", template.join(F.col("rendered")))
    )
    validated_text = F.when(
        template.parse(F.col("text")) == F.col("source"), F.col("text")
    ).otherwise(
        F.raise_error(
            "The template is ambiguous: a conversation doesn't parse back to its turns."
        )
    )
    return parts_df.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        validated_text.alias("text"),
        _loss_spans(loss_role, len(template.begin)).alias("loss_spans"),
    )


def _loss_spans(loss_role: str, start_offset: int) -> Column:
    def body_span(turn: Column, cumulative_length: Column) -> Column:
        end = start_offset + cumulative_length - F.length(turn["tail"])
        return F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))

    lengths = F.transform(
        "rendered", lambda t: F.length(F.concat(t["head"], t["body"], t["tail"]))
    )
    spans = F.zip_with("rendered", cumulative_sums(lengths), body_span)
    return F.filter(spans, lambda _, i: F.col("source")[i]["role"] == loss_role)


def _char_reference(character: str) -> str:
    return f"{_ESCAPE_CHAR}#{ord(character)};"


def _regex_escape(text: str) -> str:
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)
