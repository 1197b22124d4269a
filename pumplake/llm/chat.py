"""Apply a chat template to conversations for training, using only built-in Spark functions.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. A null role or text is treated
as an empty string. Turns are sorted by turn number (nulls last), then by role and text; duplicate rows are preserved.
Rows with a null ``conv_id`` form one conversation.

Each conversation is split into *parts* of consecutive turn numbers. The template's state machine runs over each part
from every possible state and the results are composed, so validation never collects all turns into one row.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 8

ESCAPE_CHAR = "\\"

# Label prefix for roles that the template does not declare. It is followed by the hex-encoded role.
UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class Role:
    """A role's header label, and whether its text is included in the training loss."""

    label: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, the role label, ``separator``, the text and ``closing``.

    ``transitions`` maps each state to its allowed roles and their next states; the first key is the initial state.
    A complete conversation ends in one of the ``accepting`` states. In turn text, a backslash is escaped as ``\\0`` and
    the ``controls`` as ``\\1`` to ``\\9``, so text cannot be mistaken for a marker. ``loss_on_closing`` includes the
    closing marker in the loss, so the model also learns to end its turns.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]
    loss_on_closing: bool = False

    def __post_init__(self):
        labels = [role.label for role in self.roles.values()]
        edges = [
            edge for allowed in self.transitions.values() for edge in allowed.items()
        ]
        closing_prefixes = tuple(
            self.closing[:end] for end in range(1, len(self.closing))
        )
        checks = {
            "Transitions may only name declared roles and states.": (
                all(
                    role in self.roles and state in self.transitions
                    for role, state in edges
                )
                and self.accepting <= self.transitions.keys()
            ),
            "There can be nine control strings, none empty, with a backslash or starting with a digit.": (
                len(self.controls) <= 9
                and all(
                    text and ESCAPE_CHAR not in text and not text[0].isdigit()
                    for text in self.controls
                )
            ),
            "The closing marker must hold a control string, and overlap neither itself nor a header.": (
                any(text in self.closing for text in self.controls)
                and not any(
                    marker.endswith(closing_prefixes)
                    for marker in (self.closing, self.separator)
                )
                and not any(
                    self.closing in self.opening + label + self.separator
                    for label in labels
                )
            ),
            f"Labels must differ, not start with {UNKNOWN_ROLE}, and be followed by a character that none can hold.": (
                len(set(labels)) == len(labels)
                and not any(label.startswith(UNKNOWN_ROLE) for label in labels)
                and self.separator[:1]
                not in "".join([*labels, UNKNOWN_ROLE, "0123456789ABCDEF"])
            ),
        }
        for message, is_valid in checks.items():
            if not is_valid:
                raise ValueError(message)


DEFAULT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System"),
        "user": Role("User"),
        "assistant": Role("Assistant", loss=True),
        "tool": Role("Tool"),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=frozenset({"answered"}),
    opening="### ",
    separator=":\n",
    closing="</turn>\n",
    controls=("###", "</turn>"),
)


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one row per segment of the formatted conversations; ``part`` and ``position`` define their order.

    Each turn yields three segments of ``kind`` 'header', 'body' and 'closing', each with a ``role``, ``text`` and
    ``loss`` flag. ``status`` is the conversation's status from ``validate_turn_order``. Text is aggregated per part,
    so no task has to hold a whole conversation.
    """
    segments_df = _build_conversation_parts(turns, template).select(
        "*", F.posexplode("segments").alias("position", "segment")
    )
    return segments_df.select(
        "conversation.conv_id", "status", "part", "position", "segment.*"
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return the ``validate_turn_order`` rows with each conversation's ``segments`` and concatenated ``text``.

    Out-of-order conversations are formatted too; filter on ``status`` to drop them. Only multi-part conversations are
    shuffled twice. Use ``build_chat_segments`` for conversations that are too large for a single row.
    """
    parts_df = _build_conversation_parts(turns, template)
    validation_cols = ["conversation.conv_id", "status", "n_turns", "n_in_order"]
    sorted_segments = F.sort_array(F.collect_list(F.struct("part", "segments")))[
        "segments"
    ]
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .groupBy(*validation_cols)
        .agg(F.flatten(sorted_segments))
    )
    conversations_df = (
        parts_df.filter("n_parts = 1")
        .select(*validation_cols, "segments")
        .union(multi_part_df)
    )
    return conversations_df.withColumn("text", F.array_join("segments.text", ""))


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return ``status``, ``n_turns`` and ``n_in_order`` (turns before the first invalid one) for each ``conv_id``.

    The status is 'out_of_order' if any role transition is invalid, otherwise 'complete' or 'unfinished'.
    """
    return _validate_role_transitions(_add_turn_keys(turns), template).select(
        "conversation.conv_id", "status", "n_turns", "n_in_order"
    )


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Replace backslashes and the template's control strings with escape codes."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        _get_escape_codes(template),
        text,
    )


def unescape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Restore text that was encoded by ``escape``."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])),
        _get_escape_codes(template)[::-1],
        text,
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array with the ``role`` and ``text`` of each turn."""
    role_by_label = _literal_map(
        {role.label: name for name, role in template.roles.items()}
    )

    def parse_turn(formatted_turn: Column) -> Column:
        label_and_body = F.substr(formatted_turn, F.lit(len(template.opening) + 1))
        label = F.substring_index(label_and_body, template.separator, 1)
        role = F.coalesce(
            role_by_label[label],
            F.unhex(F.substr(label, F.lit(len(UNKNOWN_ROLE) + 1))).cast("string"),
        )
        body = F.substr(label_and_body, F.length(label) + len(template.separator) + 1)
        return F.struct(role.alias("role"), unescape(body, template).alias("text"))

    closing_regex = "".join(
        f"\\x{{{ord(character):x}}}" for character in template.closing
    )
    return F.transform(F.array_remove(F.split(text, closing_regex), ""), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Concatenate and unescape the text of the segments included in the loss."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], ""),
        template,
    )


def _get_escape_codes(template: ChatTemplate) -> list[tuple[str, str]]:
    return [
        (text, f"{ESCAPE_CHAR}{code}")
        for code, text in enumerate([ESCAPE_CHAR, *template.controls])
    ]


def _literal_map(values: Mapping[str, object]) -> Column:
    return F.create_map(*[F.lit(item) for pair in values.items() for item in pair])


def _add_turn_keys(turns: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        F.shiftright(turn, PART_BITS).alias("part"),
        turn.alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )


def _validate_role_transitions(
    keyed_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Run the state machine over each conversation's roles. States are indices; an invalid transition yields null."""
    states = list(template.transitions)
    transition_table = {
        f"{states.index(state)} {role}": states.index(target)
        for state, allowed in template.transitions.items()
        for role, target in allowed.items()
    }

    def make_accumulator(state: Column, n_turns: Column) -> Column:
        return F.struct(state, n_turns).cast("struct<state: int, n_turns: long>")

    def apply_turn(acc: Column, role: Column) -> Column:
        state = _literal_map(transition_table)[
            F.concat(acc["state"].cast("string"), F.lit(" "), role)
        ]
        return make_accumulator(state, acc["n_turns"] + state.isNotNull().cast("long"))

    def apply_part(acc: Column, outcomes: Column) -> Column:
        outcome = F.get(outcomes, acc["state"])
        return make_accumulator(
            outcome["state"], acc["n_turns"] + F.coalesce(outcome["n_turns"], F.lit(0))
        )

    start_states = F.array(
        *[make_accumulator(F.lit(state), F.lit(0)) for state in range(len(states))]
    )
    sorted_roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"]
    parts_df = keyed_df.groupBy("conversation", "part").agg(sorted_roles.alias("roles"))
    outcomes_df = parts_df.withColumn(
        "outcomes",
        F.transform(
            start_states, lambda start: F.aggregate("roles", start, apply_turn)
        ),
    )
    sorted_outcomes = F.sort_array(F.collect_list(F.struct("part", "outcomes")))[
        "outcomes"
    ]
    conversations_df = outcomes_df.groupBy("conversation").agg(
        F.collect_list("part").alias("parts"),
        F.sum(F.array_size("roles")).alias("n_turns"),
        F.aggregate(sorted_outcomes, start_states[0], apply_part).alias("reached"),
    )
    status = (
        F.when(F.col("reached.state").isNull(), "out_of_order")
        .when(
            F.col("reached.state").isin(
                [states.index(state) for state in template.accepting]
            ),
            "complete",
        )
        .otherwise("unfinished")
    )
    return conversations_df.withColumns(
        {"status": status, "n_in_order": F.col("reached.n_turns")}
    ).drop("reached")


def _build_conversation_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation part, with its ``segments`` and the conversation's validation result."""
    label_by_role = _literal_map(
        {name: role.label for name, role in template.roles.items()}
    )
    loss_roles = [name for name, role in template.roles.items() if role.loss]

    def render_turn(turn: Column) -> Column:
        role = turn["role"]
        loss = turn["role"].isin(loss_roles)
        label = F.coalesce(
            label_by_role[role], F.concat(F.lit(UNKNOWN_ROLE), F.hex(role))
        )

        def make_segment(kind: str, text: Column, in_loss: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                role.alias("role"),
                text.alias("text"),
                in_loss.alias("loss"),
            )

        return F.array(
            make_segment(
                "header",
                F.concat(F.lit(template.opening), label, F.lit(template.separator)),
                F.lit(False),
            ),
            make_segment("body", escape(turn["text"], template), loss),
            make_segment(
                "closing",
                F.lit(template.closing),
                loss & F.lit(template.loss_on_closing),
            ),
        )

    keyed_df = _add_turn_keys(turns)
    validation_df = _validate_role_transitions(keyed_df, template).withColumns(
        {"n_parts": F.array_size("parts"), "part": F.explode("parts")}
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts_df = keyed_df.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))
    joined_df = parts_df.join(validation_df.drop("parts"), ["conversation", "part"])
    return joined_df.withColumn(
        "segments", F.flatten(F.transform("turns", render_turn))
    ).drop("turns")
