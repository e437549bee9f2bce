"""From the event log of a chat service to training text with a loss mask, with SQL functions only.

An event has ``conv_id``, ``message_id``, ``sequence``, ``kind``, ``role`` and ``text``. Its kind says what it
does to its message:

==============  ==========================================================
``start``       opens the message, with its role and perhaps a first text
``delta``       appends streamed text
``edit``        replaces the whole text
``regenerate``  discards the text so far and starts another attempt
``delete``      removes the message, until an edit or regeneration revives it
==============  ==========================================================

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside a text, every ``<|`` gets a backslash
between its two characters, and one more if it has some there already. So no text can forge a control string,
and the original can always be restored. Roles are URL-encoded, which leaves the usual ones as they are.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyward.functions.expressions import is_in, named_columns, quoted, named_struct
from tallyward.llm.frames import with_columns_evaluated_once
from tallyward.operators.ranking import with_running_totals
from tallyward.operators.relational import window

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PAGE_SIZE = 1024
_RESET_EVENTS = ("start", "edit", "regenerate", "delete")
_MESSAGE_KEY = ["conv_id", "message_id"]
_TURN_ORDER = ["position", "message_id"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def escape(text: str) -> str:
    """SQL: a text with its control strings made harmless."""
    return rf"regexp_replace({text}, r'<(\\*)\|', r'<\\$1|')"


def unescape(text: str) -> str:
    """SQL: the reverse of :func:`escape`."""
    return rf"regexp_replace({text}, r'<\\(\\*)\|', r'<$1|')"


def replay_events(events: DataFrame) -> DataFrame:
    """The final messages: ``conv_id``, ``message_id``, ``position``, ``role`` and ``text``.

    Events apply in the order of ``sequence``, which may be of any orderable type; nulls come first. A message
    keeps the ``position`` of its first event and the first role that was given, else an empty one. Of a
    message's events with one sequence only the first counts, by kind, role and text, so those delivered again
    do no harm. A null text is empty, null ids are ids like any other, and events of other kinds are ignored.

    Each message is folded apart from the rest of its conversation, and only the events since its last reset
    are gathered, so neither a huge conversation nor endless regenerations meet in one task's memory. A log
    that is partitioned by conversation already is not shuffled at all.
    """
    known = events.filter(is_in("kind", (*_RESET_EVENTS, "delta"))).select(
        *_MESSAGE_KEY, "sequence", "kind", "role", "text"
    )
    newest_first = ["sequence DESC NULLS LAST", "kind", "role", "text"]
    repeated = named_columns(
        repeated=f"lag(struct(sequence)) {window(_MESSAGE_KEY, newest_first)} <=> struct(sequence)"
    )
    later_resets = f"count_if({is_in('kind', _RESET_EVENTS)}) {window(_MESSAGE_KEY, newest_first, _PRECEDING_ROWS_FRAME)}"
    marked = (
        known.select("*", *repeated)
        .filter("NOT repeated")
        .select("*", *named_columns(current=f"{later_resets} = 0"))
    )
    folded = marked.groupBy(*_MESSAGE_KEY).agg(
        *named_columns(
            position="min(struct(sequence)).sequence",
            role="(min(struct(sequence, role)) FILTER (WHERE role IS NOT NULL)).role",
            parts="sort_array(collect_list(struct(sequence, kind, text)) FILTER (WHERE current))",
        )
    )
    return folded.filter("parts[0].kind <> 'delete'").select(
        *_MESSAGE_KEY,
        "position",
        *named_columns(role="coalesce(role, '')", text="concat_ws('', parts.text)"),
    )


def render_turns(
    messages: DataFrame, trained_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """One row per message with its ``turn`` as text.

    ``loss_start`` and ``loss_length`` give the code points of the turn, from 0, that are trained on: the text
    of a trained role, without the markers. For other roles both are null.
    """
    parts = messages.select(
        *_MESSAGE_KEY,
        "position",
        *named_columns(
            head=rf"concat({quoted(TURN_START)}, url_encode(role), '\n')",
            body=escape("text"),
            trained=is_in("role", trained_roles) if trained_roles else "false",
        ),
    )
    return parts.select(
        *_MESSAGE_KEY,
        "position",
        *named_columns(
            turn=f"concat(head, body, {quoted(TURN_END)})",
            loss_start="if(trained, length(head), NULL)",
            loss_length="if(trained, length(body), NULL)",
        ),
    )


def format_chats(
    events: DataFrame, trained_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """One row per conversation that has a message: ``conv_id``, its ``formatted`` text and its ``loss_spans``.

    A span has the ``start``, from 0, and the ``length`` of one trained text, in code points. Messages follow
    each other by position, then by id. See :func:`fold_events` for odd events, and :func:`format_segments` for
    conversations too long to be one value.
    """
    return _concat_turns(render_turns(replay_events(events), trained_roles), "conv_id")


def format_segments(
    events: DataFrame,
    segment_chars: int = 1_000_000,
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """:func:`format_chats` cut between turns, with a row per ``conv_id`` and ``segment``.

    Segment n holds the turns that start from n times ``segment_chars`` on in the formatted conversation, and
    its spans count from its own start. No turn is cut, so a segment may run over by one, and a very long turn
    leaves a gap in the numbers. No task sorts or holds a whole conversation, even one that is most of the log.
    """
    if segment_chars < 1:
        raise ValueError("A segment must have room for at least one character.")
    turns = render_turns(replay_events(events), trained_roles)
    measured = with_running_totals(
        turns, _TURN_ORDER, ["conv_id"], chars="length(turn)"
    )
    segment = named_columns(
        segment=f"(chars_so_far - length(turn)) DIV {segment_chars:d}"
    )
    return _concat_turns(measured.select("*", *segment), "conv_id", "segment")


def _concat_turns(turns: DataFrame, *by: str) -> DataFrame:
    """The ``formatted`` text and the ``loss_spans`` of each group of rendered turns."""
    earlier = window(by, _TURN_ORDER, _PRECEDING_ROWS_FRAME)
    span = named_struct(
        start=f"coalesce(sum(length(turn)) {earlier}, 0) + loss_start",
        length="bigint(loss_length)",
    )
    placed = turns.select("*", *named_columns(span=span))
    gathered = placed.groupBy(*by).agg(
        *named_columns(
            turns=f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)}, turn, span)))"
        )
    )
    return gathered.select(
        *by,
        *named_columns(
            formatted="concat_ws('', turns.turn)",
            loss_spans="filter(turns.span, span -> span.start IS NOT NULL)",
        ),
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Add to formatted chats what their text alone says: the ``turns`` (role, text) and the ``loss_text``."""
    blocks = (
        rf"regexp_extract_all(formatted, r'(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E', 1)"
    )
    role = r"url_decode(substring_index(block, '\n', 1))"
    text = unescape(r"substring(block, instr(block, '\n') + 1)")
    # Finding a code point means scanning up to it, so spans are cut from pages rather than from the whole text.
    pages = f"slice(pages, int(span.start DIV {_PAGE_SIZE}) + 1, int(span.length DIV {_PAGE_SIZE}) + 2)"
    masked = unescape(
        f"substring(concat_ws('', {pages}), int(span.start % {_PAGE_SIZE}) + 1, int(span.length))"
    )
    given = chats.select("conv_id", "formatted", "loss_spans")
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            given, pages=f"regexp_extract_all(formatted, '(?s).{{1,{_PAGE_SIZE}}}+', 0)"
        ),
        turns=f"transform({blocks}, block -> {named_struct(role=role, text=text)})",
        loss_text=f"concat_ws('', transform(loss_spans, span -> {masked}))",
    ).drop("pages")
