"""Chat records of many layouts as training text with a loss mask.

Corpora keep conversations in different shapes: a prompt with a completion, an
instruction with an input and an output, or a list of messages under various
names. A record's shape is the set of its nested field paths, whatever their
types; the shape's hash, its fingerprint, selects the layout that says where
the turns are. A new layout is one more entry in LAYOUTS, not code.

The template writes each turn as

    <|turn|>ROLE
    TEXT<|end|>

Inside roles and texts, `<|` is written as `\\1` and a backslash as `\\0`, so a
text cannot end its turn or begin another, and `parse_chat` gives back exactly
what `format_chat` was given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
TURNS_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where one shape of record keeps its turns.

    `shape` is the record's schema as Spark writes it, field names in
    alphabetical order, without the types of plain values. Turns are either `fields`, pairs of a role and the field
    with its text, or the items of the list `each`, with their `role` and
    `text` fields; `roles` translates role names.
    """
    name: str
    shape: str
    fields: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("completion", "OBJECT<completion, prompt>", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("response", "OBJECT<prompt, response>", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("system response", "OBJECT<prompt, response, system>",
           fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", "OBJECT<instruction, output>", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", "OBJECT<input, instruction, output>",
           fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", each="messages"),
    Layout("shared", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", each="conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
)


def record_shape(record: Column) -> Column:
    """The nested field paths of a variant, in the notation of `Layout.shape`."""
    plain_type = r"(: |(?<=ARRAY<)|^)(?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9,]*\))?(?=[,>]|$)"
    return F.regexp_replace(F.schema_of_variant(record), plain_type, "")


def _turns(record: Column, layout: Layout) -> Column:
    if layout.fields:
        return F.array(*[F.struct(F.lit(role).alias("role"), F.try_variant_get(record, f"$.{field}", "string").alias("text"))
                         for role, field in layout.fields])
    items = F.try_variant_get(record, f"$.{layout.each}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")

    def turn(item):
        role = item[layout.role]
        for theirs, ours in layout.roles:
            role = F.when(item[layout.role] == theirs, ours).otherwise(role)
        return F.struct(role.alias("role"), item[layout.text].alias("text"))

    return F.transform(items, turn)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` (record: a JSON text, ...) with layout, fingerprint and turns.

    turns is an array of role and text, in the order of the record; a missing
    or null role or text becomes empty. A record that is null or no JSON has
    neither fingerprint nor turns. One whose fingerprint no layout has keeps
    its fingerprint, so that the missing layout can be found and added.
    """
    known = F.col("__fingerprint")
    names, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS_TYPE)
    for layout in layouts:
        same = known == F.xxhash64(F.lit(layout.shape))
        names = F.when(same, layout.name).otherwise(names)
        turns = F.when(same, _turns(F.col("__variant"), layout)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                   F.coalesce(t["text"], F.lit("")).alias("text")))
    keep = [F.col(f"`{c}`") for c in records.columns if c.lower() not in ("layout", "fingerprint", "turns")]
    read = records.withColumn("__variant", F.try_parse_json("record"))
    return (read.withColumn("__fingerprint", F.when(F.col("__variant").isNotNull(), F.xxhash64(record_shape(F.col("__variant")))))
            .select(*keep, names.alias("layout"), known.alias("fingerprint"), filled.alias("turns")))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\0")), F.lit("<|"), F.lit("\\1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("<|")), F.lit("\\0"), F.lit("\\"))


def format_chat(turns: Column, learn: str = "assistant") -> tuple[Column, Column]:
    """The training text of `turns` and its loss mask.

    The mask is an array of start (characters before it) and length: the texts
    of the role `learn`, without the marks around them. A line feed in a role
    is written as `\\2`.
    """
    heads = F.transform(turns, lambda t: F.concat(F.lit(TURN), F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\2")), F.lit("\n")))
    texts = F.transform(turns, lambda t: escape(t["text"]))
    formatted = F.array_join(F.zip_with(heads, texts, lambda h, t: F.concat(h, t, F.lit(END))), "")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(done, turn):
        head = F.length(escape(turn["role"])) + F.size(F.split(turn["role"], "\n")) - 1 + len(TURN) + 1
        length = F.length(escape(turn["text"])).cast("bigint")
        span = F.struct((done["at"] + head).alias("start"), length.alias("length"))
        return F.struct((done["at"] + head + length + len(END)).alias("at"),
                        F.when(turn["role"] == learn, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return formatted, F.aggregate(turns, start, add)["spans"]


def parse_chat(formatted: Column) -> Column:
    """The turns that `format_chat` wrote."""
    written = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")

    def turn(t):
        role = F.substring_index(t, "\n", 1)
        text = F.substr(t, F.length(role) + 2)
        role = F.replace(F.substr(role, F.lit(len(TURN) + 1)), F.lit("\\2"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(written, turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """What the loss mask covers, as it was before it was escaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def formatted_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`canonical_turns` of `records` with formatted and loss_spans, null where there are no turns."""
    turned = canonical_turns(records, layouts)
    formatted, spans = format_chat(F.col("turns"))
    return turned.withColumns({"formatted": formatted, "loss_spans": spans})


def chat_digests(records: DataFrame) -> DataFrame:
    """Per record (conv_id, record) what its training text says when read back.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars and layout, to compare a formatted corpus with its source.
    """
    read = formatted_chats(records).select(
        "conv_id", "layout", F.length("formatted").cast("bigint").alias("formatted_chars"),
        parse_chat(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars", "layout")
