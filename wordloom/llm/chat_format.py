"""Chat records of differing layouts as one marked-up text each, with a loss mask.

A record is a JSON-like variant value.  The known nested field paths that it
has are hashed to a fingerprint, which selects a declarative mapping from
its layout to canonical turns.  The template marks each turn with control
strings; the same strings inside texts are escaped and can be restored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.rows import carry, let, restore

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|break|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths that make up a layout, and its turns as (role, path of the text)
    or, for a list of messages, as (list, role field, text field)."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None


LAYOUTS = (
    Layout("messages", ("$.messages", "$.messages[0].role", "$.messages[0].content"), messages=("messages", "role", "content")),
    Layout("no messages", ("$.messages",), messages=("messages", "role", "content")),
    Layout("exchange", ("$.conversations", "$.conversations[0].from", "$.conversations[0].value"), messages=("conversations", "from", "value")),
    Layout("instruction", ("$.instruction", "$.output"), (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("instruction with input", ("$.instruction", "$.input", "$.output"), (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout("prompt and completion", ("$.prompt", "$.completion"), (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("prompt and response", ("$.prompt", "$.response"), (("user", "$.prompt"), ("assistant", "$.response"))),
)
#: Names that some layouts give to the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of those known field paths that a record has; other fields do not change it."""
    known = sorted({p for x in layouts for p in x.paths})
    return F.xxhash64(F.concat_ws("\n", *(F.when(F.try_variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in known)))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.messages:
        field, role, text = layout.messages
        found = F.try_variant_get(record, f"$.{field}", f"array<struct<`{role}`:string,`{text}`:string>>")
        renamed = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
        named = (lambda m: F.coalesce(renamed[m[role]], m[role])) if layout.name == "exchange" else (lambda m: m[role])
        return F.transform(found, lambda m: F.struct(F.coalesce(named(m), F.lit("")).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))
    return F.array(*(F.struct(F.lit(r).alias("role"), F.coalesce(F.try_variant_get(record, p, "string"), F.lit("")).alias("text")) for r, p in layout.turns))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns (role, text) of a record; null if its fingerprint is that of no layout."""

    def select(mark: Column) -> Column:
        chosen = F.lit(None).cast(TURNS)
        for x in layouts:
            known = F.xxhash64(F.lit("\n".join(sorted(x.paths))))
            chosen = F.when(mark == known, _turns(record, x)).otherwise(chosen)
        return chosen

    return let(fingerprint(record, layouts), select)


def escape(text: Column) -> Column:
    r"""Put a backslash between < and |, so that no control string is left; backslashes already there stay."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))


def formatted(turns: Column) -> Column:
    """The turns as one text: a start mark, the role, a line break, the text and an end mark each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), escape(t["text"]), F.lit(END))), "")


def loss_mask(turns: Column, role: str = "assistant") -> Column:
    """Ranges [start, end), in characters of the formatted text, that a model should learn: texts of ``role``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        first = state["at"] + F.length(_head(turn))
        last = first + F.length(escape(turn["text"]))
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        spans = F.when(turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((last + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def read_turns(text: Column) -> Column:
    """The turns that a formatted text was made from."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        end = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(len(START) + 1), end - len(START) - 1), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, end + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_masked(text: Column, spans: Column) -> Column:
    """All text under a loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversations_from_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record (conv_id, record) with a list of messages per conversation, from one row per turn.

    Turns are ordered by number, then role, then text; repeated rows stay
    repeated, null texts and roles are empty, and rows without a conversation
    id form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    message = F.struct(F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("content"))
    grouped = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    messages = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return grouped.select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add formatted and loss_spans to every row.

    ``record`` is a variant.  A record of an unknown layout, or null, gives
    null in both columns; one without turns gives an empty text.  Columns of
    the result's names are replaced.
    """
    turned = carry(records, turns=canonical_turns(F.col(record), layouts))
    return restore(turned, formatted=formatted(F.col("turns")), loss_spans=loss_mask(F.col("turns")))
