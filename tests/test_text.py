"""Unit tests for tokenization, lemmatization, POS tagging, entity recognition and term weights."""

import random

import pytest
from pyspark.errors import PythonException

from nosomine import Settings
from nosomine.functions.text import tokens, deduplicate_words
from nosomine.learning.suffix_models import load_suffix_recognizer, load_suffix_tagger
from nosomine.operators.entities import (
    GenericTermFilter,
    LexiconRecognizer,
    filter_disease_mentions,
)
from nosomine.operators.plugins import plugged_recognizer, plugged_tagger
from nosomine.operators.terms import find_collocations, compute_term_weights
from nosomine.operators.text import (
    LexiconTagger,
    WordForms,
    WordLists,
    number_words,
    to_token_rows,
    to_word_rows,
)
from nosomine.plans.text import mention_highlights
from nosomine.sources.tables import SCHEMAS
from tests import small_corpus
from tests.expected import assert_same_rows


def make_single_column_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def tokenize_article(spark, title, abstract=""):
    schema = "paper_id string, title string, abstract string"
    return to_token_rows(spark.createDataFrame([("1", title, abstract)], schema))


def word_lists(spark, stop="", noun="", exceptions=()):
    rows = [(word, "exception", lemma) for word, lemma in exceptions]
    rows += [(word, "stop", None) for word in stop.split()]
    rows += [(word, "noun", None) for word in ["", *noun.split()]]
    return WordLists(spark.createDataFrame(rows, SCHEMAS["word_lists"]))


def test_tokens_are_runs_of_unicode_letters_numbers_and_underscores(spark):
    cases = {
        None: [],
        " ... ": [],
        "NF-κB Ca²⁺ a_b": ["NF", "κB", "Ca²", "a_b"],
        "<i>Ab-2</i>": ["i", "Ab", "2", "i"],
        "Sjögren's éx 𝛼 癌": ["Sjögren", "s", "e", "x", "𝛼", "癌"],
    }
    assert (
        dict(
            make_single_column_df(spark, "text", cases)
            .select("text", tokens("text"))
            .collect()
        )
        == cases
    )


def test_deduplicate_words_removes_duplicates_at_any_position(spark):
    cases = {"a b a": "a b", " a a\tA a, ": "a A a,", "  ": ""}
    deduplicated_df = make_single_column_df(spark, "text", cases).select(
        "text", deduplicate_words("text")
    )
    assert dict(deduplicated_df.collect()) == cases


def test_add_lemmas_selects_shortest_dictionary_candidate(spark):
    lexicon = word_lists(
        spark,
        stop="the will",
        noun="will leaf leave glasses glass axe ax axis base basis basal woman body fox",
        exceptions=[
            ("axes", "axis"),
            ("bases", "basis"),
            ("bases", "basal"),
            ("foxes", None),
        ],
    )
    expected_lemmas = {
        "leaves": "leaf",
        "glasses": "glass",
        "women": "woman",
        "bodies": "body",
        "axes": "axis",
        "bases": "basal",
        "foxes": "foxes",
        "wills": "will",
        "schwannomas": "schwannomas",
        "s": "s",
    }
    tokens_df = make_single_column_df(
        spark, "token", ["The", "will", *map(str.upper, expected_lemmas)]
    )
    assert dict(lexicon.add_lemmas(tokens_df).collect()) == expected_lemmas


def test_lexicon_tag_takes_precedence_over_word_shape_rules(spark):
    tagger = LexiconTagger(
        spark.createDataFrame([("family", "NN")], SCHEMAS["tag_lexicon"])
    )
    expected_tags = {
        "family": "NN",
        "12": "CD",
        "²": "NN",
        "fully": "RB",
        "fed": "VBD",
        "ring": "VBG",
    }
    assert (
        dict(tagger(make_single_column_df(spark, "token", expected_tags)).collect())
        == expected_tags
    )


def test_adjacent_or_overlapping_spans_with_same_label_merge_across_fields(
    either_spark,
):
    long_name = " ".join("klmnopqrstuv")
    lexicon = [
        *(
            (phrase, "DISEASE")
            for phrase in ("a b", "a b", "b c", "d", long_name, "", "x  a")
        ),
        ("c d", "DESEASE"),
    ]
    recognizer = LexiconRecognizer(
        either_spark.createDataFrame(lexicon, SCHEMAS["entity_lexicon"])
    )
    words_df = number_words(
        tokenize_article(either_spark, "x a b", f"c d x a x b {long_name} x a")
    )
    assert_same_rows(
        recognizer(words_df).drop("paper_id").collect(),
        [
            ("DISEASE", 2, 4, "a b c d"),
            ("DESEASE", 4, 2, "c d"),
            ("DISEASE", 10, 12, long_name),
        ],
    )


def test_arrays_and_word_rows_produce_same_entities(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(40)]
    lexicon = [(phrase, rng.choice("XYZ")) for phrase in phrases]
    recognizer = LexiconRecognizer(
        spark.createDataFrame(lexicon, SCHEMAS["entity_lexicon"])
    )
    rows = [(str(n), rng.choices("abcdefgh", k=n)) for n in [*range(60), 3000]]
    texts_df = spark.createDataFrame(rows, "paper_id string, words array<string>")
    assert_same_rows(
        recognizer.in_texts(texts_df).collect(),
        recognizer(to_word_rows(texts_df)).collect(),
    )


def test_word_forms_tags_lemma_instead_of_surface_form(either_spark):
    word_rows = [("will", "stop", None), ("will", "noun", None), ("fly", "noun", None)]
    word_rows += [("bed", "noun", None), ("run", "noun", None)]
    tag_rows = [
        ("fly", "NN"),
        ("flies", "VBZ"),
        ("run", "VB"),
        ("runs", "NNS"),
        ("acute", "JJ"),
    ]
    word_forms = WordForms(
        either_spark.createDataFrame(word_rows, SCHEMAS["word_lists"]),
        either_spark.createDataFrame(tag_rows, SCHEMAS["tag_lexicon"]),
    )
    title = "Will wills FLIES beds runs acute 12 other"
    actual = (
        word_forms.tagged(tokenize_article(either_spark, title))
        .select("token", "tag")
        .collect()
    )
    expected = "will NN", "fly NN", "bed VBD", "run VB", "acute JJ", "12 CD", "other NN"
    assert_same_rows(actual, map(str.split, expected))
    papers_df = either_spark.sql(
        f"SELECT '1' paper_id, '{title}' title, ' , ' abstract"
    )
    assert word_forms.arrays(papers_df, ["NN", "''"]).collect() == [
        ("1", ["will", "fly", "other"], [])
    ]


def test_highlight_offsets_refer_to_original_text(either_spark, tmp_path):
    title = "«𝛼» BREAST (the) acute"
    abstract = "Cancers! Study: asthma study Asthma"
    papers = [("1", title, abstract), ("2", None, "Tumours")]
    papers.append(("3", "", "x asthma. " * 20_000))
    inputs = small_corpus.write(
        tmp_path, papers=[(*row, None, None) for row in papers * 2]
    )
    actual = mention_highlights(either_spark, inputs).drop("label").collect()
    assert_same_rows(
        actual,
        [
            ("1", 2, "breast cancer", 5, 30, "BREAST (the) acute Cancers"),
            ("1", 5, "asthma", 40, 45, "asthma"),
            ("1", 7, "asthma", 53, 58, "Asthma"),
            ("2", 1, "tumour", 2, 8, "Tumours"),
            *(
                ("3", 2 * n + 2, "asthma", 10 * n + 4, 10 * n + 9, "asthma")
                for n in range(20_000)
            ),
        ],
    )


def test_filter_disease_mentions_keeps_mentions_up_to_30_code_points(spark):
    rows = [
        ("DISEASE", "𝛼" * 30),
        ("DESEASE", "a"),
        ("DISEASE", "a" * 31),
        ("CHEMICAL", "a"),
    ]
    entities_df = spark.createDataFrame(
        rows, "label string, mention string"
    ).selectExpr("*", "'1' AS paper_id", "1 AS start_word")
    filtered_df = filter_disease_mentions(entities_df, Settings()).select(
        "label", "mention"
    )
    assert_same_rows(filtered_df.collect(), rows[:2])


def test_generic_term_filter_drops_only_exact_matches(spark):
    term_filter = GenericTermFilter(
        make_single_column_df(spark, "term", ["disease", "Tumor", "pain ", None])
    )
    mentions_df = make_single_column_df(
        spark, "mention", ["disease disease", "heart disease", "tumor", "pain"]
    )
    filtered_df = term_filter.specific_diseases(mentions_df).select("disease")
    assert_same_rows(filtered_df.collect(), [("heart disease",), ("tumor",), ("pain",)])


def test_plugin_tagger_receives_fields_and_recognizer_receives_full_text(spark):
    tagged_df = plugged_tagger(load_suffix_tagger)(
        tokenize_article(spark, "viral signal", "toxic dose")
    )
    expected_tags = {"viral": "JJ", "signal": "NN", "toxic": "JJ", "dose": "NN"}
    assert dict(tagged_df.select("token", "tag").collect()) == expected_tags

    words_df = number_words(
        tokenize_article(spark, "β omaha glioma", "colitis x anemia")
    )
    assert_same_rows(
        plugged_recognizer(load_suffix_recognizer)(words_df)
        .drop("paper_id", "label")
        .collect(),
        [(3, 2, "glioma colitis"), (6, 1, "anemia")],
    )


def test_plugin_tagger_raises_on_tag_count_mismatch(spark):
    tagger = plugged_tagger(lambda: lambda fields: [["NN"] for _ in fields])
    with pytest.raises(PythonException, match="one tag per token"):
        tagger(tokenize_article(spark, "two words")).collect()


def test_collocation_count_is_subtracted_from_both_unigram_counts(spark):
    diseases = [f"breast cancers other{i}" for i in range(12)]
    diseases += ["the cancer 12", "abscess abscesss", "cysts"]
    disease_lists_df = spark.createDataFrame(
        [("1", "matches", i, disease) for i, disease in enumerate(diseases, 1)],
        "gene_id string, kind string, ord int, disease string",
    )
    stop_words = word_lists(spark, stop="the")
    collocations_df = find_collocations(disease_lists_df, stop_words).select(
        "phrase", "n"
    )
    assert collocations_df.collect() == [("breast cancer", 12)]
    assert_same_rows(
        compute_term_weights(disease_lists_df, stop_words, limit=5)
        .select("term", "weight")
        .collect(),
        [
            ("breast cancer", 1.0),
            *((word, 1 / 12) for word in "abscess abscesss cancer cysts".split()),
        ],
    )
