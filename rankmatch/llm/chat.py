"""Chat records of many layouts turned into one training format with a loss mask.

A record's layout is recognised by a fingerprint: the hash of its nested field
paths. Each known fingerprint selects a declared mapping to canonical turns of a
role and a text. Turns are then written between control strings; where a text holds
such a string itself, or a backslash, a backslash is put in, so the format can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Nested field paths of each known layout, in alphabetical order, and the turns it holds. r is
# the record as a map of texts, items the objects of its list.
LAYOUTS = {
    "role,text": "array(struct(r['role'] as role, r['text'] as text))",
    "content,role": "array(struct(r['role'] as role, r['content'] as text))",
    "messages.content,messages.role": "transform(items, m -> struct(m['role'] as role, m['content'] as text))",
    "conversations.from,conversations.value":
        "transform(items, m -> struct(case m['from'] when 'human' then 'user' when 'gpt' then 'assistant' else m['from'] end as role,"
        " m['value'] as text))",
    "prompt,response": "array(struct('user' as role, r['prompt'] as text), struct('assistant' as role, r['response'] as text))",
    "prompt,response,system":
        "array(struct('system' as role, r['system'] as text), struct('user' as role, r['prompt'] as text),"
        " struct('assistant' as role, r['response'] as text))",
    "instruction,output": "array(struct('user' as role, r['instruction'] as text), struct('assistant' as role, r['output'] as text))",
    "input,instruction,output":
        "array(struct('user' as role, concat_ws('\\n', r['instruction'], nullif(r['input'], '')) as text),"
        " struct('assistant' as role, r['output'] as text))",
}
LISTS = ("messages", "conversations")
# Texts of a record may be as long as a string can be.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
LEARNED_ROLE = "assistant"


def field_paths(record: Column, items: Column, known: set[str]) -> Column:
    """The nested field paths of a record that occur in ``known``, as one text. Other fields don't matter."""
    named = F.array(*map(F.lit, sorted(known)))
    own = F.array_except(F.map_keys(record), F.array(*map(F.lit, LISTS)))
    nested = F.flatten(F.transform(items, lambda m: F.map_keys(m)))
    which = F.when(F.map_contains_key(record, LISTS[0]), f"{LISTS[0]}.").otherwise(f"{LISTS[1]}.")
    paths = F.concat(own, F.coalesce(F.transform(F.array_distinct(nested), lambda k: F.concat(which, k)), F.array().cast("array<string>")))
    return F.array_join(F.sort_array(F.array_intersect(paths, named)), ",")


def canonical_turns(records: DataFrame, layouts: dict[str, str] | None = None) -> DataFrame:
    """One row per turn of each record: ``conv_id, turn, place, role, text``.

    ``records`` has ``conv_id, turn`` and ``record``, a JSON text or a map of field names and
    texts. Fields that no layout names are ignored. Null roles and texts become empty; texts
    may have any length. A record that is null, isn't JSON, has an unknown layout or an empty list of turns
    gives one row with a null ``place`` and role, so nothing is lost unseen.
    """
    layouts = layouts or LAYOUTS
    known = {path for paths in layouts for path in paths.split(",")}
    record = F.col("record") if dict(records.dtypes)["record"].startswith("map") else F.from_json("record", "map<string,string>", ANY_LENGTH)
    parsed = records.select("conv_id", "turn", record.alias("r"))
    listed = F.coalesce(*(F.col("r")[name] for name in LISTS))
    parsed = parsed.withColumn("items", F.from_json(listed, "array<map<string,string>>", ANY_LENGTH))
    parsed = parsed.withColumn("print", F.xxhash64(field_paths(F.col("r"), F.col("items"), known)))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, mapping in layouts.items():
        turns = F.when(F.col("print") == F.xxhash64(F.lit(paths)), F.expr(mapping)).otherwise(turns)
    opened = parsed.select("conv_id", "turn", F.posexplode_outer(turns).alias("place", "t"))
    filled = lambda c: F.when(F.col("place").isNotNull(), F.coalesce(f"t.{c}", F.lit(""))).alias(c)
    return opened.select("conv_id", "turn", "place", filled("role"), filled("text"))


def escaped(text: Column) -> Column:
    """A backslash before each backslash and inside each control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"([<\[])(?=/?(s>|INST\]))", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """Each conversation as one text: ``conv_id, formatted, segments``.

    A turn is ``<s>[INST]role[/INST]text</s>``. ``segments`` gives for each turn where
    its text starts (code points from 0), its length, and whether it is learned (the
    assistant's). Turns go by ``turn``, then ``place``, role and text; repeated rows stay. Turns of unknown
    layout are left out. Offsets are running sums in a sorted window, which spills;
    a conversation is one text in the end, so its turns meet in one task.
    """
    head, body = F.concat(F.lit("<s>[INST]"), escaped(F.col("role")), F.lit("[/INST]")), escaped(F.col("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "place", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    parts = turns.where("place is not null").withColumns({"head": head, "body": body})
    length = F.char_length("body").cast("long")
    end = F.sum(F.char_length("head") + length + 4).over(order) - 4
    parts = parts.select("conv_id", F.struct(
        (end - length).alias("start"), length.alias("length"), (F.col("role") == LEARNED_ROLE).alias("loss"),
        F.concat("head", "body", F.lit("</s>")).alias("piece")).alias("p"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("p")).alias("p"))
    return whole.select("conv_id", F.array_join("p.piece", "").alias("formatted"),
                        F.transform("p", lambda p: F.struct(p["start"], p["length"], p["loss"])).alias("segments"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped: an array of role and text."""
    pieces = F.split(formatted, "</s>")
    def turn(piece):
        sides = F.split(piece, r"\[/INST\]", 2)
        return F.struct(unescaped(F.substring(sides[0], 10, 2**31 - 1)).alias("role"), unescaped(sides[1]).alias("text"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats rows of ``conv_id, turn, role, text`` and sums up what the result holds when read back."""
    record = F.create_map(F.lit("role"), "role", F.lit("text"), "text")
    chats = format_chats(canonical_turns(conversations.select("conv_id", "turn", record.alias("record"))))
    back = chats.select("conv_id", "formatted", "segments", read_back(F.col("formatted")).alias("turns"))
    learned = F.filter(F.arrays_zip("turns", "segments"), lambda z: z["segments"]["loss"])
    back = back.withColumn("learned", F.array_join(F.transform(learned, lambda z: z["turns"]["text"]), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
