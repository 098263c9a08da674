import hashlib
import random

from cartera.llm.chat import format_conversations, summarize_formatted

# Made-up turns, full of strings that look like the template's own marks.
PARTS = ["<|im_end|>", "<\\|im_sep|>", "<|", "</s>", "<s>", "[INST]", "[\\/INST]", "<<SYS>>", "<<", "\\", "\n", "é😀", "hi ", ""]
SCHEMA = "conv_id long, turn int, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_survive_formatting(spark):
    rng = random.Random(2)
    rows = [
        (c, t, rng.choice(["system", "user", "assistant", "assistant", None, "<|im_sep|>"]), "".join(rng.choices(PARTS, k=rng.randint(0, 6))))
        for c in range(80)
        for t in range(rng.randint(1, 9))
    ]
    rows += [(-1, 0, "user", None), (-2, None, "assistant", "a"), (-2, 3, "assistant", "</s>")]
    want = {}
    for conv in {r[0] for r in rows}:
        turns = [(r or "", x or "") for c, t, r, x in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])) if c == conv]
        learnt = "".join(x for r, x in turns if r == "assistant")
        want[conv] = (len(turns), sha("".join(f"{r}\n{x}\n" for r, x in turns)), len(learnt), sha(learnt))
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    got = {r.conv_id: tuple(r)[1:5] for r in summarize_formatted(format_conversations(df)).collect()}
    assert got == want


def test_same_role_turns_share_marks(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "<s>")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_end|><|im_start|>assistant<|im_sep|><\\s><|im_end|>"
    )
    assert [p.text for p in row.pieces if p.loss] == ["<\\s>"]


def test_empty_table(spark):
    assert summarize_formatted(format_conversations(spark.createDataFrame([], SCHEMA + ", turns int"))).count() == 0
