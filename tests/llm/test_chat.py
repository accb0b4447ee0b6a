"""Chat records of several layouts become one format and can be read back."""

# All turns below are made up for the test; some imitate control strings.

import json

from pyspark.sql import functions as F

from dayloom.llm import chat

ODD = "</s>[INST] <|end|> <\\|turn|> [\\/INST]<<SYS>> é\n"
PAIR = [("user", ODD), ("assistant", ODD)]
RECORDS = [
    ({"messages": [{"role": r, "content": t} for r, t in PAIR]}, "messages", PAIR),
    ({"dialog": {"exchanges": [{"value": t, "from": r} for r, t in PAIR]}}, "exchanges", PAIR),
    ({"completion": ODD, "prompt": ODD}, "prompt", PAIR),
    ({"system": "", "instruction": ODD, "output": ODD}, "instruction", [("system", ""), *PAIR]),
    ({"messages": []}, "messages", []),
    ({"id": 7, "messages": [{"role": r, "content": t, "weight": 1} for r, t in PAIR]}, "messages", PAIR),
    ({"conversations": [{"from": f, "value": ODD} for f in ("human", "gpt")], "tags": []}, "conversations", PAIR),
    ({"instruction": ODD, "input": "", "output": ODD}, "task", PAIR),
    ({"instruction": "Add.", "input": "1 2", "output": "3", "source": "made up"}, "task", [("user", "Add.\n\n1 2"), ("assistant", "3")]),
    ({"instruction": ODD, "response": ODD}, "task response", PAIR),
    ({"prompt": ODD, "response": ODD}, "response", PAIR),
    ({"question": ODD, "answer": ODD}, "question", PAIR),
]


def test_layouts_round_trip(spark):
    lines = [(k, json.dumps(record), "old") for k, (record, _, _) in enumerate(RECORDS)]
    lines += [(98, '{"unknown": 1}', ""), (99, "no json", ""), (None, None, None)]
    chats = chat.canonical_turns(spark.createDataFrame(lines, "id long, record string, chat string"), "record")
    made = chats.select("id", "chat.layout", chat.format_chat(F.col("chat.turns")).alias("made"))
    got = {r["id"]: r for r in made.select("*", chat.read_chat(F.col("made.text"), F.col("made.mask")).alias("read")).collect()}
    for k, (_, layout, turns) in enumerate(RECORDS):
        assert got[k]["layout"] == layout
        assert [tuple(t) for t in got[k]["read"]["turns"]] == turns
        assert got[k]["read"]["trained"] == [t for r, t in turns if r == "assistant"]
        assert got[k]["made"]["text"].count(chat.START) == len(turns)
    assert [(got[k]["layout"], got[k]["made"]["text"]) for k in (98, 99, None)] == [(None, None)] * 3
    assert {r["layout"]: r["records"] for r in chat.layout_counts(chats).collect()}[None] == 3
