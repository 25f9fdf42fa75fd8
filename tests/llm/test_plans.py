"""Test query plan efficiency and package isolation, which query results alone cannot verify."""

import ast
import re
from pathlib import Path

import pytest

import fleetgauge
from fleetgauge.llm import chat, quality, queries, secret_scan, simhash, toxicity
from fleetgauge.llm.convnet import ConvNet


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("operator", "condition"),
    [
        (secret_scan.scan_secrets, "size(secrets) > 0"),
        (quality.measure_quality, "base_failed"),
        (simhash.with_fingerprint, "fingerprint != 0"),
        (lambda docs_df: toxicity.score_toxicity(docs_df, ConvNet()), "score > 0.5"),
    ],
)
def test_python_udf_is_evaluated_once_without_shuffle(
    spark, corpus, plan_of, operator, condition
):
    plan = plan_of(
        operator(queries.read_table(spark, corpus, "documents")).filter(condition)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_scan_is_pruned_to_id_and_text_columns(spark, corpus, plan_of):
    plan = plan_of(queries.secret_findings(spark, corpus))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_short_chats_shuffle_once_and_long_chats_use_composite_partition_keys(
    spark, plan_of
):
    schema = "conv_id long, seq long, message_id long, event string, role string, text string"
    formatted_df = chat.format_chats(spark.createDataFrame([], schema))
    assert (
        plan_of(formatted_df.filter("NOT split")).count("Exchange hashpartitioning")
        == 1
    )
    plan = plan_of(formatted_df.filter("split"))
    assert re.findall(r"Exchange \w+\(conv_id#\w+, (\w+)", plan) == [
        "part",
        "message_id",
    ]


def test_core_library_does_not_import_llm_package():
    package_dir = Path(fleetgauge.__file__).parent
    for file in set(package_dir.rglob("*.py")) - set(package_dir.glob("llm/*.py")):
        nodes = ast.walk(ast.parse(file.read_text(encoding="utf-8")))
        imports = [
            ast.unparse(x) for x in nodes if isinstance(x, ast.Import | ast.ImportFrom)
        ]
        assert not re.search(r"\bllm\b", " ".join(imports)), file
