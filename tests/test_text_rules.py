"""Edge cases of tagging, tracking, places, sentences and scoring, on made-up rows."""

from pyspark.sql import functions as F

from tidings.functions.geo import geo_point, place_key, place_text
from tidings.functions.text import hashtags, sentences, strip_periods, words
from tidings.operators.posts import TrackTerms, keyword_tag, tracked
from tidings.operators.sentiment import Lexicon, last_sentence_score, sentiment_class

TERMS = TrackTerms.from_list("zorb, zorbix, Zorbixa,klimavo, heat pump")


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_tag_keeps_leading_space_and_last_term_wins(spark):
    assert one(spark, lambda c: keyword_tag(c, TERMS), "the zorbix works") == " zorbix"
    assert one(spark, lambda c: keyword_tag(c, TERMS), "Zorbix works") == "zorb"
    assert one(spark, lambda c: keyword_tag(c, TERMS), "#zorbixa") == "zorb"
    assert one(spark, lambda c: keyword_tag(c, TERMS), "a ZORBIXA b") == " Zorbixa"
    assert one(spark, lambda c: keyword_tag(c, TERMS), "zorbixation") == "zorb"
    assert one(spark, lambda c: keyword_tag(c, TERMS), "nothing") is None
    assert one(spark, lambda c: keyword_tag(c, TERMS), None) is None


def test_tracking_is_whole_words_any_case(spark):
    def is_tracked(text):
        return one(spark, lambda c: tracked(c, TERMS), text)
    assert is_tracked("#Zorbix!")
    assert not is_tracked("zorbixation")
    assert is_tracked("a PUMP for the Heat")
    assert not is_tracked("heat-pumps")
    assert not is_tracked("")
    assert is_tracked("zorb")
    assert not is_tracked(None)


def test_places(spark):
    cases = {"Paris, France": " France", "Paris": "Paris", "Paris,": "Paris", "Paris, ": " ",
             "a,b,,": "b", "": "", ",": "", None: None}
    for loc, want in cases.items():
        assert one(spark, place_text, loc) == want, loc
    assert one(spark, place_key, " Paris ") == "paris"
    assert one(spark, place_key, " ") is None
    assert one(spark, place_key, None) is None


def test_sentences_and_scores(spark):
    lex = Lexicon.from_dict({"great": 1, "awful": -1})

    def classify(text):
        return one(spark, lambda c: sentiment_class(last_sentence_score(strip_periods(c), lex)), text)
    assert classify("Great. Awful.") == "Neutral"
    assert classify("Great! Awful") == "Negative"
    assert classify("great great great") == "Very positive"
    assert classify("Really?! ok") == "Neutral"
    assert classify("great! ") == "Positive"
    assert classify("!!!") == "Neutral"
    assert classify("...") is None
    assert one(spark, lambda c: sentences(c), "Great! Awful") == ["Great!", " Awful"]
    assert one(spark, lambda c: sentences(c), "Really?! ok") == ["Really?!", " ok"]
    assert one(spark, lambda c: strip_periods(c), "see https://t.co/x 3.5") == "see https://tco/x 35"


def test_words_hashtags_and_points(spark):
    assert one(spark, words, "Heat-Pump #Zorbix!") == ["heat", "pump", "zorbix"]
    assert one(spark, hashtags, "##x # #Ab_1 a#b") == ["x", "Ab_1", "b"]
    df = spark.createDataFrame([(48.85, 2.0), (0.0001, -0.5), (1.0, None)], "lat double, lon double")
    got = [r[0] for r in df.select(geo_point(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["48.85,2.0", "1.0E-4,-0.5", None]
