"""Chat formatting: records of any known layout become turns, and turns become one training text.

The nested field paths of a record are its fingerprint, which selects a declarative mapping to
turns of role and text. Typed tables have one fingerprint, from their columns; JSON records are
fingerprinted row by row. A conversation is then written as

    <s>role[INST]text[/INST]</s> ...

with the spans of what an assistant says as the loss mask. Control strings inside roles and texts
get a ``~`` after their first character (and one more if they have some), so that they can be
told from real ones and read back exactly. Uses DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field paths of known record layouts, and where their turns are: either (role, path of the text) for
#: each turn, or the path of a list and the fields of role and text in it. A role that starts with
#: "$" is read from that field.
LAYOUTS: dict[str, tuple] = {
    "<role,text>": (("$role", "text"),),
    "<role,text,turn>": (("$role", "text"),),
    "<messages[<content,role>]>": ("messages", "role", "content"),
    "<conversations[<from,value>]>": ("conversations", "from", "value"),
    "<completion,prompt>": (("user", "prompt"), ("assistant", "completion")),
    "<prompt,response>": (("user", "prompt"), ("assistant", "response")),
    "<instruction,output>": (("user", "instruction"), ("assistant", "output")),
    "<input,instruction,output>": (("system", "instruction"), ("user", "input"), ("assistant", "output")),
}
#: Names that lists of "from" and "value" give to the roles.
SPEAKERS = {"human": "user", "gpt": "assistant"}

_TURNS = "array<struct<role:string,text:string>>"
_CONTROL = r"(/?s>|/?INST\])"


def field_paths(kind: T.DataType) -> str:
    """The nested field names of a type, sorted, as the keys of ``LAYOUTS`` write them."""
    if isinstance(kind, T.StructType):
        return "<" + ",".join(f.name + field_paths(f.dataType) for f in sorted(kind.fields, key=lambda f: f.name)) + ">"
    if isinstance(kind, T.ArrayType):
        return "[" + field_paths(kind.elementType) + "]" if field_paths(kind.elementType) else ""
    return ""


def _json_field_paths(record: Column) -> Column:
    """The same for a variant column, row by row."""
    paths = F.regexp_replace(F.schema_of_variant(record), r"(: )?\b(?!OBJECT<|ARRAY<)[A-Z_]+(\(\d+,\s*\d+\))?(?=[,>]|$)", "")
    paths = F.regexp_replace(paths, r"ARRAY<((?:[^<>]|<[^<>]*>)*)>", "[$1]")
    return F.regexp_replace(F.regexp_replace(paths, r"OBJECT|: |\[\]", ""), ", ", ",")


def _turns(layout: tuple, text: Callable[[str], Column], items: Callable[[str, str, str], Column]) -> Column:
    if isinstance(layout[0], str):
        return items(*layout)
    return F.array(*(
        F.struct((text(role[1:]) if role[0] == "$" else F.lit(role)).alias("role"), text(path).alias("text"))
        for role, path in layout
    )).cast(_TURNS)


def _named(role: Column, field: str) -> Column:
    for name, meaning in SPEAKERS.items() if field == "from" else ():
        role = F.when(role == name, meaning).otherwise(role)
    return role


def table_turns(rows: DataFrame, fields: list[str]) -> Column:
    """Turns of each row of a typed table whose ``fields`` have a known layout."""
    fingerprint = field_paths(T.StructType([rows.schema[f] for f in fields]))
    if fingerprint not in LAYOUTS:
        raise ValueError(f"no mapping for records with the fields {fingerprint}")

    def items(path: str, role: str, text: str) -> Column:
        return F.transform(path, lambda x: F.struct(_named(x[role], role).alias("role"), x[text].alias("text"))).cast(_TURNS)

    return _turns(LAYOUTS[fingerprint], F.col, items)


def json_turns(record: Column) -> Column:
    """Turns of each JSON record in a string column; null where it is no JSON or has no known layout."""
    parsed = F.try_parse_json(record)
    fingerprint = F.xxhash64(_json_field_paths(parsed))

    def text(path: str) -> Column:
        return F.try_variant_get(parsed, f"$.{path}", "string")

    def items(path: str, role: str, text: str) -> Column:
        listed = F.try_variant_get(parsed, f"$.{path}", f"array<struct<{role}:string,{text}:string>>".replace("from:", "`from`:"))
        return F.transform(listed, lambda x: F.struct(_named(x[role], role).alias("role"), x[text].alias("text")))

    found = F.lit(None).cast(_TURNS)
    for paths, layout in LAYOUTS.items():
        found = F.when(fingerprint == F.xxhash64(F.lit(paths)), _turns(layout, text, items)).otherwise(found)
    return F.when(parsed.isNotNull(), found)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(~*){_CONTROL}", "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])~(~*){_CONTROL}", "$1$2$3")


def format_chats(records: DataFrame, key: str, turns: Column, order: str) -> DataFrame:
    """One training text for each conversation.

    ``turns`` gives the turns of each record, ``key`` the column that names its conversation
    and ``order`` the one by which records follow each other (ties by role and text; nulls
    first). Null roles and texts count as empty, records without turns are left out, and
    records with a null key are one conversation. Returns key, formatted and loss_spans: start
    (from 1) and length of what assistants say, in characters of the formatted text.
    """
    spoken = records.select(F.col(key).alias("key"), F.col(order).alias("at"), F.posexplode(turns).alias("k", "turn")).select(
        "key", "at", "k", F.coalesce("turn.role", F.lit("")).alias("role"), F.coalesce("turn.text", F.lit("")).alias("text")
    )
    head = F.concat(F.lit("<s>"), escape(F.col("role")), F.lit("[INST]"))
    written = spoken.select("key", "at", "k", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit("[/INST]</s>"))
    so_far = Window.partitionBy("key").orderBy("at", "k", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = written.select(
        "key", "role", piece.alias("piece"), F.length("head").alias("head"), F.length("body").alias("length"),
        (F.sum(F.length(piece).cast("long")).over(so_far) - F.length(piece)).alias("start"),
    )
    said = F.sort_array(F.collect_list(F.struct("start", "piece", "role", "head", "length")))
    spans = F.transform(
        F.filter("said", lambda x: x["role"] == "assistant"),
        lambda x: F.struct((x["start"] + x["head"] + 1).alias("start"), x["length"].alias("length")),
    )
    return placed.groupBy("key").agg(said.alias("said")).select(
        F.col("key").alias(key), F.array_join(F.transform("said", lambda x: x["piece"]), "").alias("formatted"), spans.alias("loss_spans")
    )


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted text."""
    pieces = F.split(formatted, r"\[/INST\]</s>")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda x: F.struct(
            unescape(F.substring_index(F.substr(x, F.lit(4)), "[INST]", 1)).alias("role"),
            unescape(F.substr(x, F.locate("[INST]", x) + 6)).alias("text"),
        ),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Checks of formatted chats, read back from their text: turns, and all that is under the loss mask."""
    turns = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    loss = F.array_join(F.transform("loss_spans", lambda x: unescape(F.substr("formatted", x["start"].cast("int"), x["length"]))), "")
    return chats.withColumn("turns", read_chat(F.col("formatted"))).withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
