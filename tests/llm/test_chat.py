"""Chat formatting. All conversations here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from leafline.llm.chat import PART_TYPE, ChatTemplate, format_conversations
from leafline.llm.queries import formatted_conversation_digests
from leafline.operators.reshape import create_small_dataframe
from tests.support import group_rows, records

PLAIN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 1_024, "height": 513},
        {"type": "text", "text": "Is 🙂 an <image>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "No</s>"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "audio"},
        {"text": "See."},
    ]
    rows = [
        (7, 2, "assistant", answer),
        (7, 1, "user", question),
        (7, 0, "system", None),
        (7, 3, "user", [None]),
    ]
    turns_df = create_small_dataframe(
        spark, rows, f"conv_id bigint, turn int, role string, parts array<{PART_TYPE}>"
    )
    (result,) = records(format_conversations(turns_df, col("parts")))

    def get_span_text(span):
        return result["text"][span["start"] :][: span["length"]]

    assert result["text"] == (
        "<s>system\n</s>"
        "<s>user\n<image>\nIs 🙂 an &#60;image>?\n<audio></s>"
        "<s>assistant\nNo&#60;/s>\n<document>\n<audio>\nSee.</s>"
        "<s>user\n</s>"
    )
    assert [
        (get_span_text(part), part["type"], part["uri"], part["n_tokens"])
        for part in result["attachments"]
    ] == [
        ("<image>", "image", "a.png", 85 + 4 * 170),
        ("<audio>", "audio", "b.wav", 38),
        ("<document>", "document", "c.pdf", 768),
        ("<audio>", "audio", None, 25),
    ]
    assert result["attachment_tokens"] == 765 + 38 + 768 + 25
    assert list(map(get_span_text, result["loss_spans"])) == ["No&#60;/s>", "See."]


@pytest.mark.usefixtures("either_size")
def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<image>",
        "&",
        "&#60;",
        "&#38;",
        "#10;",
        "<",
        "/s>",
        "\n",
        "é🙂",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "two\nlines</s>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))) or None,
        )
        for conv_id, n_turns in ((1, 1), (2, 9), (3, 900), (None, 300))
        for turn in [*range(-n_turns // 3, n_turns), None]
    ]
    rows += [
        (4, 0, "assistant", "b"),
        (4, 0, "user", "a"),
        (4, 0, "user", "a"),
        (4, 1, "assistant", "long " * 200_000),
    ]
    turns_df = create_small_dataframe(spark, rng.sample(rows, len(rows)), PLAIN_SCHEMA)
    colliding_df = turns_df.withColumns(
        dict.fromkeys(["piece", "parts", "start", "turns", "n_rows"], lit("other"))
    )
    result = {
        row.conv_id: row
        for row in formatted_conversation_digests(colliding_df).collect()
    }

    assert len(result) == 5
    for conv_id, conv_turns in group_rows(rows, lambda row: row[0]).items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in conv_turns
        )
        assistant_text = "".join(
            text or "" for _, _, role, text in conv_turns if role == "assistant"
        )
        assert result[conv_id][1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
        assert result[conv_id].formatted_chars > len(transcript)


def test_empty_input_returns_no_rows(spark):
    assert (
        formatted_conversation_digests(
            create_small_dataframe(spark, [], PLAIN_SCHEMA)
        ).collect()
        == []
    )


def test_formatting_plan_has_no_python_operators(spark, tiny_dir, capsys):
    formatted_conversation_digests(
        spark.read.parquet(f"{tiny_dir}/conversations.parquet")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


@pytest.mark.parametrize("control", ["", "END", "<<end>>", "&end;"])
def test_rejects_unescapable_control_string(control):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=control)
