"""Jobs paired with their reference SQL."""

from tidings.plans import (hashtags, hashtags_sql, places, places_sql, posts, posts_sql,
                           sentiment, sentiment_sql, streams, streams_sql, topic,
                           topic_sql)


def without_time(job):
    """The job's rows without the processing-time column."""
    def run(spark, data_dir):
        return job(spark, data_dir).drop("timeStamp")
    return run



ORACLES = {
    "drop_notices": (posts.drop_notices, posts_sql.VALID_POSTS),
    "track_filter": (posts.track_filter, posts_sql.TRACKED_POSTS),
    "keyword_tag": (posts.keyword_tag, posts_sql.KEYWORD_TAGS),
    "place_query": (posts.place_query, posts_sql.PLACE_QUERIES),
    "duplicate_posts": (posts.duplicate_posts, posts_sql.DUPLICATE_IDS),
    "post_length_stats": (posts.post_length_stats, posts_sql.LENGTH_STATS),
    "language_mix_daily": (posts.language_mix_daily, posts_sql.LANGUAGE_SHARES),
    "top_posters": (posts.top_posters, posts_sql.TOP_AUTHORS),
    "keyword_comentions": (posts.keyword_comentions, posts_sql.TERM_PAIRS),
    "distinct_posts_daily": (posts.distinct_posts_daily, posts_sql.DAILY_DISTINCT_POSTS),
    "build_gazetteer": (places.build_gazetteer, places_sql.GAZETTEER),
    "geocode_posts": (places.geocode_posts, places_sql.POST_GEOGRAPHY),
    "geocode_coverage": (places.geocode_coverage, places_sql.COVERAGE),
    "unresolved_places": (places.unresolved_places, places_sql.UNRESOLVED),
    "ambiguous_places": (places.ambiguous_places, places_sql.AMBIGUOUS),
    "top_places": (places.top_places, places_sql.TOP_RESOLVED),
    "country_daily_posts": (places.country_daily_posts, places_sql.COUNTRY_DAYS),
    "split_sentences": (sentiment.split_sentences, sentiment_sql.SENTENCES),
    "score_sentences": (sentiment.score_sentences, sentiment_sql.SENTENCE_SCORES),
    "analyze_posts": (sentiment.analyze_posts, sentiment_sql.ANALYZED_POSTS),
    "keyword_country_sentiment": (sentiment.keyword_country_sentiment,
                                  sentiment_sql.KEYWORD_COUNTRY_SENTIMENT),
    "sentiment_counts": (sentiment.sentiment_counts, sentiment_sql.SENTIMENT_BY_DIMENSION),
    "sentiment_timeline": (sentiment.sentiment_timeline, sentiment_sql.HOURLY_SENTIMENT),
    "sentiment_share_daily": (sentiment.sentiment_share_daily, sentiment_sql.DAILY_SENTIMENT_SHARE),
    "sentiment_moving_average": (sentiment.sentiment_moving_average, sentiment_sql.WEEKLY_SCORE),
    "user_sentiment_profile": (sentiment.user_sentiment_profile, sentiment_sql.AUTHOR_PROFILES),
    "geo_grid_sentiment": (sentiment.geo_grid_sentiment, sentiment_sql.MAP_CELLS),
    "lexicon_label_agreement": (sentiment.lexicon_label_agreement, sentiment_sql.LABEL_AGREEMENT),
    "extract_hashtags": (hashtags.extract_hashtags, hashtags_sql.OCCURRENCES),
    "top_hashtags_daily": (hashtags.top_hashtags_daily, hashtags_sql.DAILY_TOP),
    "hashtag_cooccurrence": (hashtags.hashtag_cooccurrence, hashtags_sql.PAIRS),
    "trending_hashtags": (hashtags.trending_hashtags, hashtags_sql.TRENDING),
    "topic_partition_progress": (topic.topic_partition_progress, topic_sql.PARTITION_PROGRESS),
    "decode_messages": (topic.decode_messages, topic_sql.DECODED_MESSAGES),
    "reject_report": (topic.reject_report, topic_sql.DAILY_REJECTS),
    "compact_topic": (topic.compact_topic, topic_sql.COMPACTED),
    "late_messages_report": (topic.late_messages_report, topic_sql.LATENESS),
    "reindex_topic": (without_time(streams.reindex_topic), topic_sql.INDEX_DOCUMENTS),
    "analyze_stream": (without_time(streams.analyze_stream), topic_sql.INDEX_DOCUMENTS),
    "country_sentiment_stream": (streams.country_sentiment_stream, topic_sql.COUNTRY_SENTIMENT),
    "search_posts": (streams.search_posts, streams_sql.SEARCH_RESULTS),
    "ingest_backfill": (streams.ingest_backfill, streams_sql.BACKFILL_RECORDS),
    "keyword_sentiment_daily": (sentiment.keyword_sentiment_daily, sentiment_sql.KEYWORD_DAILY),
    "sentiment_hour_of_day": (sentiment.sentiment_hour_of_day, sentiment_sql.HOUR_OF_DAY),
    "hashtag_sentiment": (sentiment.hashtag_sentiment, sentiment_sql.HASHTAG_SENTIMENT),
    "keyword_counts_stream": (streams.keyword_counts_stream, streams_sql.MINUTE_KEYWORD_COUNTS),
    "hashtag_trends_stream": (streams.hashtag_trends_stream, streams_sql.SLIDING_HASHTAG_COUNTS),
}
