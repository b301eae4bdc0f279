"""Registry of the library's jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweir.plans.accounts import erasure, networks, profiles, subscriptions
from tallyweir.plans.ingest import intake, quality, usage
from tallyweir.plans.journeys import attribution, cohorts, histories, importance
from tallyweir.plans.models import propensity, segments
from tallyweir.plans.orders import baskets, customers, facts, fulfilment, sales
from tallyweir.plans.traffic import anomalies, estimates, per_user, properties, volume
from tallyweir.streaming import (
    daily_counts,
    drop_repeats,
    user_sessions,
    user_state,
    view_purchase_pairs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        networks.invitation_roots,
        networks.linked_user_groups,
        profiles.profile_merge,
        subscriptions.plan_history,
        subscriptions.plan_subscribers,
        subscriptions.revenue_by_plan_in_force,
        erasure.user_erasure,
        intake.intake_load,
        intake.intake_rejects,
        intake.intake_file_report,
        quality.activity_audit,
        quality.lateness_profile,
        usage.daily_usage_refresh,
        cohorts.purchase_funnel,
        cohorts.weekly_retention,
        histories.user_sessions,
        histories.last_view_before_event,
        histories.smoothed_latency,
        histories.route_transitions,
        attribution.campaign_revenue,
        attribution.anonymous_event_owners,
        importance.page_importance,
        propensity.purchase_propensity,
        segments.user_segments,
        customers.balance_subtotals,
        customers.customer_running_totals,
        customers.customer_year_overlap,
        fulfilment.orders_without_lines,
        fulfilment.orders_with_returns,
        sales.pricing_summary,
        sales.revenue_by_nation,
        sales.top_lines_per_part,
        facts.sales_fact_load,
        baskets.parts_bought_together,
        estimates.approx_active_users,
        estimates.approx_frequent_paths,
        estimates.approx_latency_quantiles,
        per_user.event_counts_wide,
        per_user.event_counts_long,
        properties.props_totals,
        properties.event_tags,
        volume.daily_activity,
        volume.sliding_activity,
        volume.route_traffic,
        volume.activity_cube,
        anomalies.traffic_anomalies,
        daily_counts.stream_daily_counts,
        drop_repeats.stream_drop_repeats,
        user_sessions.stream_user_sessions,
        user_state.stream_user_state,
        view_purchase_pairs.stream_view_purchase_pairs,
    )
}
