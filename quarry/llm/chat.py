"""Chats in many record layouts brought into one template with a loss mask.

The nested field paths of a record are hashed; the hash selects a declared mapping that reads
the record's turns. The template marks turns with control strings, escapes such strings inside
texts so that reading back gives the exact text, and notes where the assistant's words stand.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "array<struct<role:string,text:string>>"
END = "<|end|>"
#: What may follow the first character of a control string: the template's own marks and those
#: of other common chat templates.
CONTROL = r"(\|[^|<>]{0,40}\|>|/?s>|</?SYS>>|/?INST\])"
#: Records of more bytes may be refused by the variant parser, for a string over 20,000,000
#: characters or for their whole size. They are read as maps, and fail if that isn't possible.
LARGE = 20_000_000
READ_LARGE = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """How to read the turns of records with certain field paths.

    ``turns`` is the list of turns with its ``role`` and ``text`` fields. Without it, ``parts``
    gives the fields that hold one turn each, with their roles. ``optional`` names fields that
    are read past. ``roles`` translates role names.
    """

    name: str
    turns: str = ""
    role: str = "role"
    text: str = "content"
    parts: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> str:
        """The field paths in the form that ``field_paths`` gives for a record."""
        if self.turns:
            inner = ", ".join(sorted((self.role, self.text)))
            return f"OBJECT<{self.turns}: ARRAY<OBJECT<{inner}>>>"
        return f"OBJECT<{', '.join(sorted(path for _, path in self.parts))}>"

    def read(self, record: Column) -> Column:
        """The record's turns as role and text."""
        if not self.turns:
            value = lambda path: F.try_variant_get(record, f"$.{path}", "string")
            return F.array(*(F.struct(F.lit(r).alias("role"), value(p).alias("text")) for r, p in self.parts)).cast(TURN)
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"
        return self.named_turns(F.try_variant_get(record, f"$.{self.turns}", kind))

    def named_turns(self, items: Column) -> Column:
        known = F.create_map(*(F.lit(x) for pair in self.roles.items() for x in pair)) if self.roles else None
        named = lambda role: F.coalesce(F.try_element_at(known, F.coalesce(role, F.lit(""))), role) if self.roles else role
        return F.transform(items, lambda t: F.struct(named(t[self.role]).alias("role"), t[self.text].alias("text")))

    def read_fields(self, fields: Column) -> Column:
        """The turns of a record given as a map of its fields, or null if it has another layout."""
        names = lambda *known: F.array(*(F.lit(x) for x in sorted(known)))
        if not self.turns:
            turns = F.array(*(F.struct(F.lit(r).alias("role"), fields[p].alias("text")) for r, p in self.parts)).cast(TURN)
            return F.when(F.array_sort(F.map_keys(fields)) == names(*(p for _, p in self.parts)), turns)
        items = F.from_json(fields[self.turns], "array<map<string,string>>", READ_LARGE)
        inner = F.array_sort(F.array_distinct(F.flatten(F.transform(items, lambda t: F.map_keys(t)))))
        return F.when((F.map_keys(fields) == names(self.turns)) & (inner == names(self.role, self.text)), self.named_turns(items))


LAYOUTS = (
    Layout("messages", turns="messages"),
    Layout("conversations", turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("dialogue", turns="dialogue", role="speaker", text="text", roles={"bot": "assistant"}),
    Layout("prompt", parts=(("user", "prompt"), ("assistant", "response"))),
    Layout("completion", parts=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", parts=(("user", "instruction"), ("assistant", "output"))),
    Layout("system_prompt", parts=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def field_paths(record: Column) -> Column:
    """Nested field names of a variant without the types of their values."""
    schema = F.schema_of_variant(record)
    return F.regexp_replace(schema, r": (?!ARRAY<OBJECT|OBJECT)(?:[A-Z ]+(?:\([0-9, ]*\))?(?:<[^<>]*>)?)", "")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON column ``record`` by ``layout`` and ``turns``.

    Records that are null, no JSON or of an unknown layout have a null layout and no turns.
    """
    frame = records.withColumn("_record", F.try_parse_json("record"))
    frame = frame.withColumn("_paths", F.xxhash64(field_paths(F.col("_record"))))
    chosen = [(F.col("_paths") == F.xxhash64(F.lit(x.paths())), x) for x in layouts]
    large = (F.octet_length("record") > LARGE) & F.col("_record").isNull()
    fields = F.from_json("record", "map<string,string>", READ_LARGE)
    pick = lambda value, other: F.when(large, F.coalesce(*(other(x) for x in layouts))).otherwise(
        F.coalesce(*(F.when(hit, value(x)) for hit, x in chosen))
    )
    name = pick(lambda x: F.lit(x.name), lambda x: F.when(x.read_fields(fields).isNotNull(), F.lit(x.name)))
    turns = pick(lambda x: x.read(F.col("_record")), lambda x: x.read_fields(fields))
    return frame.withColumns({"layout": name, "turns": F.coalesce(turns, F.array().cast(TURN))}).drop("record", "_record", "_paths")


def escaped(text: Column) -> Column:
    """Control strings get one backslash after their first character, one more than they have."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){CONTROL}", "$1$2$3")


def formatted_chats(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` and ``loss_spans``.

    A turn is ``<|role|>``, a line feed, the escaped text, ``<|end|>`` and a line feed. Role
    names are URL-encoded. ``loss_spans`` has start and end, in characters from 0, of every
    assistant text. Null texts are empty; a chat without turns is an empty string.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("<|"), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("|>\n")).alias("head"),
            escaped(F.coalesce(t["text"], F.lit(""))).alias("text"), (t["role"] == "assistant").alias("loss"),
        ),
    )
    frame = chats.withColumn("_parts", parts)
    span = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, p: Column) -> Column:
        first = state["at"] + F.length(p["head"])
        last = first + F.length(p["text"])
        own = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct(
            (last + len(END) + 1).alias("at"), F.when(p["loss"], F.concat(state["spans"], own)).otherwise(state["spans"]).cast(span).alias("spans")
        )

    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), "")
    return frame.withColumns({"formatted": text, "loss_spans": F.aggregate("_parts", start, step, lambda s: s["spans"])}).drop("turns", "_parts")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted chat, as role and text."""
    pieces = F.split(formatted, r"<\|end\|>\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>\n", 1)).alias("role"),
            unescaped(F.regexp_replace(p, r"^<\|[^|]*\|>\n", "")).alias("text"),
        ),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format ``conv_id, record`` chats and describe what the output holds when it is read back."""
    chats = formatted_chats(canonical_turns(records.select("conv_id", "record")))
    turns = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    frame = chats.withColumn("_turns", read_back(F.col("formatted"))).withColumn("_loss", F.array_join(loss, ""))
    return frame.select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "layout",
    )


def json_records(turns: DataFrame, layouts: tuple[Layout, ...]) -> DataFrame:
    """Gather turn rows ``conv_id, turn, role, text`` into ``conv_id, record`` of mixed layouts.

    The layouts that hold lists of turns take chats in turn by a hash of the id. A chat with a role
    that its layout would read back as another one goes to a layout that keeps role names.
    """
    gathered = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("_turns")
    )
    lists = [x for x in layouts if x.turns]

    def record(layout: Layout) -> Column:
        back = {v: k for k, v in layout.roles.items()}
        named = lambda role: reduce(lambda c, kv: F.when(role == kv[0], kv[1]).otherwise(c), back.items(), role)
        items = F.transform("_turns", lambda t: F.struct(named(t["role"]).alias(layout.role), t["text"].alias(layout.text)))
        return F.to_json(F.struct(items.alias(layout.turns)))

    place = F.pmod(F.xxhash64("conv_id"), F.lit(len(lists)))
    keeps = lambda x: ~F.exists("_turns", lambda t: t["role"].isin(*x.roles)) if x.roles else F.lit(True)
    chosen = [F.when((place == i) & keeps(x), record(x)) for i, x in enumerate(lists)]
    plain = next(x for x in lists if not x.roles)
    return gathered.select("conv_id", F.coalesce(*chosen, record(plain)).alias("record"))
