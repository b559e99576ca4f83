"""Language identification tests. All texts, HTML pages and URLs are synthetic."""

import subprocess
import sys

from pyspark import cloudpickle
from pyspark.sql.functions import avg, col, lit, trim, when

from tests.llm.corpus import collect_sorted_by_id, generate_text
from tests.support import get_data_dir, create_df, collect_sorted_rows
from tideway.llm.language.identify import drop_unidentified, identify_languages
from tideway.llm.language.text_model import TextModel
from tideway.llm.language.web import (
    extract_url_levels,
    extract_markup_language,
    extract_visible_text,
)
from tideway.llm.plans.inputs import read_corpus_table

SCHEMA = "doc_id long, text string, tag string, url string"
SHARED_WORD = "mom"


def generate_german_text(num_words: int, seed: int) -> str:
    return generate_text(num_words, seed).translate(
        str.maketrans("aebdiknorñ", "uvwxyzchsß")
    )


def create_corpus_with_rows(spark, rows):
    """Append rows (IDs from 0) to a corpus of two languages that share one word but no hosts."""
    english = [
        (f"{generate_text(50, n)} {SHARED_WORD}", "en-GB", "http://www.one.uk/")
        for n in range(40)
    ]
    german = [
        (f"{generate_german_text(50, n)} {SHARED_WORD}", "DE", "https://www.zwei.de/")
        for n in range(40)
    ]
    english[:15] = [(text, tag, "expats.zwei.de") for text, tag, _ in english[:15]]
    indexed_rows = enumerate([*english, *german, *rows], -80)
    return create_df(spark, [(doc_id, *row) for doc_id, row in indexed_rows], SCHEMA)


def test_identifies_language_from_text_tag_and_url_signals(spark):
    expected = {
        (SHARED_WORD, "de", None): "de",
        (SHARED_WORD, "en", None): "en",
        (SHARED_WORD, None, "http://new.uk"): "en",
        (SHARED_WORD, None, "http://user@WWW.zwei.de:80/en"): "de",
        (SHARED_WORD, None, "http://expats.zwei.de/"): "en",
        (generate_text(100_000, 99), "de", "https://www.zwei.de/"): "en",
        ("日本語のテキストです、ご覧ください", None, "www.zwei.de"): None,
        ("12 + 34", "en", None): None,
        ("", "en", ""): None,
        (None, None, None): None,
    }
    identified = identify_languages(
        create_corpus_with_rows(spark, expected), col("tag"), col("url")
    )
    rows = collect_sorted_by_id(identified.filter("doc_id >= 0"))
    assert [row["language"] for row in rows] == list(expected.values())
    assert [row["kept"] for row in rows] == [
        language is not None for language in expected.values()
    ]


def test_drops_text_with_ambiguous_language(spark):
    docs = create_corpus_with_rows(spark, [(SHARED_WORD, None, None)]).withColumn(
        "kept", lit("mine")
    )
    filtered_df = drop_unidentified(docs, col("tag"), col("url"))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id < 0")
    )


def test_keeps_rare_languages_beyond_max_languages(spark):
    to_greek = str.maketrans("aebdiknorñ", "αεβδικνορμ")
    rare_rows = [
        (generate_text(50, n).translate(to_greek), tag, None)
        for n, tag in enumerate(["el", "grc", None])
    ]
    docs = create_corpus_with_rows(spark, rare_rows)
    rows = collect_sorted_by_id(
        identify_languages(docs, col("tag"), col("url"), max_languages=2)
    )
    assert [row["language"] for row in rows[-3:]] == ["el", "grc", "mis"]
    assert all(row["kept"] for row in rows)


def test_accuracy_on_held_out_documents(spark):
    docs = read_corpus_table(spark, get_data_dir("sf0.01"))
    is_held_out = col("doc_id") % 3 == 0
    identified = identify_languages(
        docs, when(~is_held_out, col("lang")), col("source")
    )
    is_correct = col("language").eqNullSafe(col("lang")) & col("kept")
    assert (
        identified.filter(is_held_out).agg(avg(is_correct.cast("int"))).first()[0]
        > 0.98
    )


def test_model_unpickles_on_worker_without_tideway_installed():
    script = "import pickle, sys; sys.modules['tideway'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(TextModel), check=True
    )


def test_parses_html_and_urls(spark):
    pages = [
        (
            1,
            "<HTML id=a LANG='fr-CA'><script>x='</p>'</script><nav>menu</nav>mot",
            "//",
        ),
        (
            2,
            '<meta http-equiv="Content-Language" content="es"><!-- a -->hola<!--',
            "a.b.co.uk/x",
        ),
        (3, None, "ftp://10.0.0.1"),
    ]
    html = col("html")
    parsed_df = create_df(spark, pages, "id int, html string, url string").select(
        "id",
        trim(extract_visible_text(html)),
        extract_markup_language(html),
        *extract_url_levels(col("url")),
    )
    assert collect_sorted_rows(parsed_df) == [
        (1, "mot", "fr-CA", None, None, None),
        (2, "hola", "es", "uk", "b.co.uk", "a.b.co.uk"),
        (3, None, None, None, None, "10.0.0.1"),
    ]
