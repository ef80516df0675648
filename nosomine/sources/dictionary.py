"""Build the English ``word_lists`` table from the noun files of a WordNet database."""

from pyspark.sql import DataFrame, SparkSession

from nosomine.sources.tables import SCHEMAS

# English function words, including the tokens that contractions such as "didn't" are split into.
ENGLISH_STOP_WORDS = """
    a about above after again against ain all am an and any are aren as at be because been before
    being below between both but by can couldn d did didn do does doesn doing don down during each
    few for from further had hadn has hasn have haven having he her here hers herself him himself
    his how i if in into is isn it its itself just ll m ma me mightn more most mustn my myself
    needn no nor not now o of off on once only or other our ours ourselves out over own re s same
    shan she should shouldn so some such t than that the their theirs them themselves then there
    these they this those through to too under until up ve very was wasn we were weren what when
    where which while who whom why will with won wouldn y you your yours yourself yourselves
""".split()


def read_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Combine stop words, nouns from ``index.noun`` and irregular plurals from ``noun.exc``."""

    def read_fields(file_name: str) -> DataFrame:
        # Skip the licence header: it is indented, so its lines start with an empty field.
        lines = spark.read.text(f"{folder}/{file_name}")
        return lines.selectExpr("split(rtrim(value), ' ') AS fields").filter(
            "fields[0] != ''"
        )

    exceptions = read_fields("noun.exc").selectExpr(
        "fields[0] AS word",
        "'exception' AS kind",
        "explode(slice(fields, 2, size(fields))) AS lemma",
    )
    nouns = read_fields("index.noun").selectExpr("fields[0]", "'noun'", "NULL")
    stop_words = spark.createDataFrame(
        [(word, "stop", None) for word in ENGLISH_STOP_WORDS], SCHEMAS["word_lists"]
    )
    return exceptions.union(nouns).union(stop_words).distinct()
