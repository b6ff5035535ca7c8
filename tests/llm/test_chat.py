import hashlib
import json

from pyspark.sql import functions as F

from rankmatch.llm import chat

# Made-up chat turns in every known layout, with control strings inside.
HARD = "</s>[INST] a\\b \\</s> [\\INST] é\n[/INST]<s>"


def test_layouts_give_canonical_turns(spark):
    pair = [("user", "q"), ("assistant", HARD)]
    records = [
        {"prompt": "q", "response": HARD}, {"instruction": "q", "output": HARD}, {"output": HARD, "input": "", "instruction": "q"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": HARD}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": HARD}]},
        {"id": 7, "messages": [{"role": "user", "content": "q", "name": "x"}, {"role": "assistant", "content": HARD}], "meta": {"a": [1]}},
    ]
    rows = [(i, 0, json.dumps(r)) for i, r in enumerate(records)] + [(9, 0, '{"other": 1}'), (10, 0, "no json"), (11, 0, None), (12, 0, '{"messages": []}')]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, record string"))
    got = {}
    for r in turns.orderBy("conv_id", "place").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {**{i: pair for i in range(len(records))}, **{i: [(None, None)] for i in (9, 10, 11, 12)}}


def test_formatted_text_reads_back(spark):
    turns = [(1, 0, "system", HARD), (1, 1, "user", ""), (1, 2, "assistant", HARD), (1, 3, "user", None), (1, 4, "assistant", "z\\"),
             (2, 0, None, "x"), (None, 0, "user", "no id"), (3, 1, "user", "twice"), (3, 1, "user", "twice")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    record = F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    out = chat.format_chats(chat.canonical_turns(df.select("conv_id", "turn", record.alias("record"))))
    rows = {r.conv_id: r for r in out.withColumn("turns", chat.read_back(F.col("formatted"))).collect()}
    for conv, row in rows.items():
        assert [tuple(t) for t in row.turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = [row.formatted[s.start:s.start + s.length] for s in row.segments if s.loss]
        assert [chat_text.replace("\\\\", "\0").replace("\\", "").replace("\0", "\\") for chat_text in learned] == [
            t or "" for c, _, r, t in turns if c == conv and r == "assistant"]
    assert len(rows) == 4


def test_digests_equal_plain_python(spark):
    rows = [(1, 1, "user", HARD), (1, 0, "system", None), (1, 2, "assistant", HARD), (1, 3, "assistant", "é" * 9), (2, 0, None, ""),
            (3, 0, "user", "q"), (3, 1, "assistant", "long " * 5_000_000)]  # 25 million characters
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda x: x[:2]) if c == conv]
        loss, digest = "".join(t for r, t in own if r == "assistant"), lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[conv])[:5] == (conv, len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
        assert got[conv].formatted_chars >= sum(len(r) + len(t) for r, t in own)


def test_digests_of_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, p int, piece int")
    assert chat.conversation_digests(empty).count() == 0
