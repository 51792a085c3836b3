"""Each query equals its expected-result SQL, run by DuckDB over the same Parquet tables."""

import pytest

from msgsort.plans import (cleaning, cleaning_sql, etl, features, features_sql, overview, quality,
                           quality_sql, text, text_sql)
from msgsort.streaming import landed, requests, streams_sql
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    (cleaning.scan_raw_messages, cleaning_sql.SCAN_RAW_MESSAGES_SQL),
    (cleaning.scan_raw_categories, cleaning_sql.SCAN_RAW_CATEGORIES_SQL),
    (cleaning.dedup_messages, cleaning_sql.DEDUP_MESSAGES_SQL),
    (cleaning.dedup_categories, cleaning_sql.DEDUP_CATEGORIES_SQL),
    (cleaning.clean_messages, cleaning_sql.CLEAN_MESSAGES_SQL),
    (cleaning.explode_labels, cleaning_sql.EXPLODE_LABELS_SQL),
    (cleaning.parse_label_flags, cleaning_sql.PARSE_LABEL_FLAGS_SQL),
    (cleaning.malformed_label_rows, cleaning_sql.MALFORMED_LABEL_ROWS_SQL),
    (cleaning.positive_labels, cleaning_sql.POSITIVE_LABELS_SQL),
    (cleaning.stage_counts, cleaning_sql.STAGE_COUNTS_SQL),
    (cleaning.flag_value_profile, cleaning_sql.FLAG_VALUE_PROFILE_SQL),
    (etl.etl_job, cleaning_sql.ETL_JOB_SQL),
    (overview.join_messages_labels, cleaning_sql.JOIN_MESSAGES_LABELS_SQL),
    (overview.training_set, cleaning_sql.TRAINING_SET_SQL),
    (overview.label_dictionary, cleaning_sql.LABEL_DICTIONARY_SQL),
    (overview.label_matrix, cleaning_sql.LABEL_MATRIX_SQL),
    (overview.sort_by_id, cleaning_sql.SORT_BY_ID_SQL),
    (overview.genre_counts, cleaning_sql.GENRE_COUNTS_SQL),
    (overview.category_counts, cleaning_sql.CATEGORY_COUNTS_SQL),
    (overview.top_categories, cleaning_sql.TOP_CATEGORIES_SQL),
    (overview.genre_label_counts, cleaning_sql.GENRE_LABEL_COUNTS_SQL),
    (overview.unlabelled_messages, cleaning_sql.UNLABELLED_MESSAGES_SQL),
    (overview.vanished_labels, cleaning_sql.VANISHED_LABELS_SQL),
    (overview.overview_job, cleaning_sql.OVERVIEW_JOB_SQL),
    (overview.display_label, text_sql.DISPLAY_LABEL_SQL),
    (text.tokenize_words, text_sql.TOKENIZE_WORDS_SQL),
    (text.remove_stopwords, text_sql.REMOVE_STOPWORDS_SQL),
    (text.lemmatize_tokens, text_sql.LEMMATIZE_TOKENS_SQL),
    (text.analyze_text_train, text_sql.ANALYZE_TEXT_TRAIN_SQL),
    (text.analyze_text_serve, text_sql.ANALYZE_TEXT_SERVE_SQL),
    (text.messages_without_tokens, text_sql.MESSAGES_WITHOUT_TOKENS_SQL),
    (text.train_serve_token_skew, text_sql.TRAIN_SERVE_TOKEN_SKEW_SQL),
    (text.ngrams, text_sql.NGRAMS_SQL),
    (features.split_train_test, features_sql.SPLIT_TRAIN_TEST_SQL),
    (features.cross_validation_folds, features_sql.CROSS_VALIDATION_FOLDS_SQL),
    (features.split_text_leakage, features_sql.SPLIT_TEXT_LEAKAGE_SQL),
    (features.fit_vocabulary, features_sql.FIT_VOCABULARY_SQL),
    (features.capped_vocabulary, features_sql.CAPPED_VOCABULARY_SQL),
    (features.term_counts, features_sql.TERM_COUNTS_SQL),
    (features.fit_idf, features_sql.FIT_IDF_SQL),
    (features.tfidf, features_sql.TFIDF_SQL),
    (features.feature_union, features_sql.FEATURE_UNION_SQL),
    (features.label_report, features_sql.LABEL_REPORT_SQL),
    (features.report_averages, features_sql.REPORT_AVERAGES_SQL),
    (features.subset_accuracy, features_sql.SUBSET_ACCURACY_SQL),
    (features.majority_baseline_report, features_sql.MAJORITY_BASELINE_REPORT_SQL),
    (overview.label_cardinality_profile, cleaning_sql.LABEL_CARDINALITY_PROFILE_SQL),
    (cleaning.quarantine_reasons, cleaning_sql.QUARANTINE_REASONS_SQL),
    (features.request_text_overlap, features_sql.REQUEST_TEXT_OVERLAP_SQL),
    (quality.label_cooccurrence, quality_sql.LABEL_COOCCURRENCE_SQL),
    (quality.conflicting_label_texts, quality_sql.CONFLICTING_LABEL_TEXTS_SQL),
    (quality.redelivery_conflicts, quality_sql.REDELIVERY_CONFLICTS_SQL),
    (quality.reconcile_exports_job, quality_sql.RECONCILE_EXPORTS_JOB_SQL),
    (quality.label_drift_by_week, quality_sql.LABEL_DRIFT_BY_WEEK_SQL),
    (quality.late_landing_profile, quality_sql.LATE_LANDING_PROFILE_SQL),
    (quality.label_keywords, quality_sql.LABEL_KEYWORDS_SQL),
    (quality.surging_terms_by_day, quality_sql.SURGING_TERMS_BY_DAY_SQL),
    (requests.request_volume_by_hour, streams_sql.REQUEST_VOLUME_BY_HOUR_SQL),
    (landed.incremental_etl_stream, streams_sql.INCREMENTAL_ETL_STREAM_SQL),
    (landed.overview_stream, streams_sql.OVERVIEW_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data = f"{data_root}/{folder}"
    problem = diff(rows_of_spark(query(spark, data)), rows_of_sql(duck(data), sql))
    assert not problem, problem
