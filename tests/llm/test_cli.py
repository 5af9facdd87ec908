"""End-to-end tests that chain the corpus CLI commands on synthetic pages and benchmark items."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import TextGenerator
from tests.support.rows import make_arrow_table, index_by_key
from vaultpulse.llm.cli import main
from vaultpulse.llm.tokenizing import default_tokenizer_path
from vaultpulse.sources.batch_table import open_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding @ to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def result(spark, tmp_path):
    return lambda name: index_by_key(open_table(spark, str(tmp_path / name)), "doc_id")


def test_commands_convert_html_pages_to_token_ids(run, result, tmp_path, capsys):
    text_gen = TextGenerator()
    item = text_gen.text(25)
    boilerplate = "\n".join(text_gen.text(8) for _ in range(3))
    unique_texts = [text_gen.text(100) for _ in range(4)]
    texts = [
        f"{unique_texts[0]}\n{boilerplate}",
        f"{unique_texts[1]}\n{boilerplate}",
        *unique_texts[2:],
    ]
    texts += [
        unique_texts[2],
        text_gen.edited(unique_texts[3], 1),
        f"{text_gen.text(60)} {item}",
        "1 2 3",
    ]
    html_docs = [
        "<nav>menu</nav><article><p>" + text.replace("\n", "<p>") for text in texts
    ]
    pages = [(doc_id, html, "north", "web") for doc_id, html in enumerate(html_docs)]
    pq.write_table(
        make_arrow_table(
            "doc_id bigint, html string, lang string, source string", pages
        ),
        tmp_path / "pages",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, item)]),
        tmp_path / "benchmark",
    )

    run("extract-text @pages @texts")
    run("train-languages @texts @languages")
    run("identify-languages @texts @languages @identified")
    run("dedup-exact @identified @distinct")
    run("dedup-near @distinct @different")
    run("decontaminate @different @benchmark @clean")
    doc_ids_by_stage = [
        sorted(result(name))
        for name in ("texts", "identified", "distinct", "different", "clean")
    ]
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, *extra_ids]
        for extra_ids in ([4, 5, 6, 7], [4, 5, 6], [5, 6], [6], [])
    ]

    run("dedup-lines @clean @trimmed")
    run("mix @trimmed @mixed web=1 --budget 2")
    run("write-tokens @mixed @tokens --end-id 7")
    capsys.readouterr()
    run("show-tokens @tokens 1 99")
    token_ids = (
        Tokenizer.from_file(default_tokenizer_path())
        .encode(unique_texts[1], add_special_tokens=False)
        .ids
    )
    assert (
        capsys.readouterr().out.splitlines()
        == [f"1: {' '.join(map(str, token_ids))} 7"] * 2
    )


def test_trained_models_are_reused_and_rerun_overwrites_scores(run, result, tmp_path):
    text_gen = TextGenerator()
    rows = [
        (doc_id, text_gen.text(50) if doc_id % 2 else f"{doc_id}! " * 50, doc_id % 2)
        for doc_id in range(40)
    ]
    pq.write_table(
        make_arrow_table("doc_id bigint, text string, good int", rows),
        tmp_path / "docs",
    )
    run("train-quality @docs @docs @classifier --label good")
    for _ in range(2):
        run("score-quality @docs @classifier @rated")
    assert pq.read_table(tmp_path / "rated").num_rows == 40
    assert all(row["predicted"] == row["good"] for row in result("rated").values())
    run("train-lm @docs @lm")
    run("score-lm @docs @lm @scored")
    assert [row["n_known"] for row in result("scored").values()] == [51] * 40


@pytest.mark.parametrize(
    "line",
    ["mix @a @b web", "mix @a @b web=-1", "score-lm @a @b @c", "show-tokens @a 1"],
)
def test_invalid_command_exits_with_error_message(run, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code and "vaultpulse.llm" in capsys.readouterr().err
