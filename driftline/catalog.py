"""Registry of all jobs, grouped by topic. The CLI subcommands are generated from it."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from driftline.plans import (
    annotation,
    backtests,
    baselines,
    corpora,
    features,
    forecasts,
    holdouts,
    imports,
    learning,
    news,
    outlooks,
    pretrained,
    profiling,
    quotes,
    regressors,
    returns,
    signals,
    stored,
    study,
    training,
    updates,
)
from driftline.streaming import cases as case_streams
from driftline.streaming import news as news_streams
from driftline.streaming import quotes as quote_streams

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Input tables": (
        imports.import_csv,
        imports.import_lines,
        imports.import_scrapes,
        profiling.table_profile,
    ),
    "Daily series": (
        quotes.load_daily_closes,
        stored.store_closes,
        quotes.quote_panel_wide,
        quotes.closes_on_dates,
        quotes.series_head_tail,
        quotes.describe_series,
        quotes.forward_fill_closes,
        quotes.interpolate_closes,
        quotes.impute_gaps_by_statistic,
        quotes.impute_gaps_along_time,
        returns.impute_gaps_from_peers,
        quotes.forward_direction_labels,
    ),
    "Returns and risk": (
        returns.daily_returns,
        returns.returns_report,
        returns.major_return_matrix,
        returns.value_at_risk,
        returns.return_histogram,
        returns.approx_return_percentiles,
        returns.exact_return_percentiles,
        returns.market_stress_days,
        returns.correlated_pairs,
    ),
    "Outside regressors": (
        regressors.regressor_panel,
        regressors.incomplete_panel_rows,
        regressors.regressor_correlations,
        regressors.shifted_macro_correlations,
        regressors.macro_within_span,
        regressors.continent_case_totals,
        regressors.vaccination_rate_daily,
    ),
    "Baselines": (
        baselines.baseline_report,
        baselines.baseline_forecasts,
        baselines.baseline_comparison,
        baselines.linear_trend_forecast,
        baselines.linear_regressor_fit,
        baselines.linear_backtest_direction,
    ),
    "Forecasts": (
        forecasts.forecast_model_fit,
        forecasts.forecast_next_weekdays,
        backtests.calibrated_forecast,
        forecasts.forecast_components,
        forecasts.regressor_weights,
        forecasts.trend_with_breaks,
        outlooks.macro_forecast_two_weeks,
        outlooks.long_range_macro_forecast,
    ),
    "Holdouts and backtests": (
        holdouts.holdout_forecast,
        stored.holdout_from_stored_closes,
        holdouts.dated_holdout_forecast,
        holdouts.dated_holdout_vs_baseline,
        holdouts.macro_holdout_forecast,
        holdouts.sentiment_forecast,
        holdouts.sentiment_in_sample_errors,
        holdouts.vaccination_forecast,
        holdouts.forecast_tuning,
        backtests.backtest_folds,
        backtests.rolling_origin_backtest,
        backtests.backtest_error_by_horizon,
        backtests.backtest_error_by_year,
        backtests.macro_backtest,
        backtests.macro_sentiment_backtest,
        backtests.keyword_sentiment_efficacy,
        backtests.sentiment_backtest,
        backtests.lagged_sentiment_backtest,
        backtests.headline_weighted_backtest,
        backtests.vaccination_backtest,
        study.model_comparison,
    ),
    "News": (
        news.archive_page_coverage,
        news.scrape_news_archive,
        news.prepare_news,
        news.headline_ticker_relevance,
        news.closes_with_headlines,
    ),
    "Corpora and features": (
        corpora.phrase_label_counts,
        corpora.sentiment_corpus,
        corpora.mood_corpus_convert,
        corpora.direction_corpus,
        corpora.panel_direction_corpus,
        corpora.ticker_direction_corpus,
        features.token_attributes,
        features.approx_vocabulary_sizes,
        features.hashed_token_features,
        features.context_ngrams,
        features.import_word_vectors,
        features.pooled_word_vectors,
        features.corpus_spans,
        features.span_encoding,
    ),
    "Classifiers": (
        training.sentiment_train_evaluate,
        training.mood_train_evaluate,
        training.direction_train_evaluate,
        learning.direction_walk_forward,
        learning.token_feature_weights,
        learning.train_with_early_stopping,
        learning.mood_model_comparison,
        pretrained.classifier_selection,
        pretrained.vector_logistic_scores,
        pretrained.span_vector_train_evaluate,
        pretrained.transformer_train_evaluate,
    ),
    "Signals from text": (
        signals.score_news_sentiment,
        pretrained.deploy_best_classifier,
        signals.crawl_to_sentiment,
        signals.relevant_sentiment,
        signals.daily_market_sentiment,
        signals.daily_ticker_sentiment,
        signals.sentiment_vs_direction,
        signals.annotate_news,
        annotation.combine_classifiers,
        annotation.extend_annotator,
        annotation.assemble_vector_models,
        signals.classify_lines,
    ),
    "Keeping tables current": (
        updates.merge_new_quotes,
        updates.append_news_files,
        updates.refresh_forecasts,
        quote_streams.stream_daily_closes,
        quote_streams.stream_rolling_mean,
        quote_streams.stream_forecast_errors,
        news_streams.stream_scrape_news,
        news_streams.stream_prepare_news,
        news_streams.stream_daily_sentiment,
        news_streams.stream_vector_scoring,
        case_streams.stream_continent_cases,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
