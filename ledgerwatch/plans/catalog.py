"""Catalog of all models and their inputs. Both jobs and ad hoc queries run from these declarations."""

from __future__ import annotations

from collections.abc import Sequence

from ledgerwatch.links import (
    blacklist,
    contacts,
    counterparties,
    registries,
    rings,
    tracing,
)
from ledgerwatch.periods import month_start
from ledgerwatch.plans.model import (
    BuildFn,
    EventDateRange,
    ModelInput,
    Keep,
    Model,
    InputRangeFn,
    afterwards,
    all_stored,
    day_before,
    eve_of_first,
    lookback_range,
    month_so_far,
    same_days,
    so_far,
)
from ledgerwatch.prepare import balances, logins, netting, profiles, warnings
from ledgerwatch.rules import (
    midnight,
    pairs,
    probing,
    releases,
    same_day,
    virtual_accounts,
    withdrawals,
)
from ledgerwatch.sources.schemas import UNDATED_LISTS

MODELS: dict[str, Model] = {}
"""All models by name, in topological order."""


def _register_model(
    name: str, build: BuildFn, inputs: Sequence[ModelInput], **options
) -> Model:
    MODELS[name] = Model(name, build, inputs, **options)
    return MODELS[name]


def _step(name: str, build: BuildFn, inputs: Sequence[ModelInput], **options) -> Model:
    """Register an intermediate model, which is shared within a run but not persisted."""
    return _register_model(name, build, inputs, keep=Keep.NOT_STORED, **options)


def _register_net_ledger(name: str, feed: str) -> Model:
    inputs = [(feed, lookback_range(netting.LOOKBACK_DAYS))]
    return _register_model(
        name,
        netting.net_reversals,
        inputs,
        keep=Keep.UPSERT,
        keys=("seq_id",),
        batches_of=feed,
    )


def _lists(*names: str, **custom_ranges: InputRangeFn) -> ModelInput:
    """Declare lookup list inputs: ``names`` are read as of the run date, ``custom_ranges`` over their given ranges."""
    return (
        "lookup_lists",
        {name: all_stored if name in UNDATED_LISTS else same_days for name in names}
        | custom_ranges,
    )


def _channel_log_input(lookback_days: int) -> ModelInput:
    return "channel_log", EventDateRange(lookback_range(lookback_days))


# Prepared tables.
net_ledger = _register_net_ledger("net_ledger", "ledger")
early_net_ledger = _register_net_ledger("early_net_ledger", "early_ledger")
_dated_net_input = (net_ledger, EventDateRange())
_account_master_input = ("account_master", so_far)
_master_inputs = (_account_master_input, ("customer_master", so_far))

status = _step("warning_status", warnings.warning_status, ["warning_flags"])
holders = _step("account_holders", profiles.account_holders, _master_inputs)
migrant_accounts = _step("migrant_accounts", profiles.migrant_accounts, _master_inputs)
customer_accounts = _step(
    "customer_accounts", logins.accounts_by_customer, [_account_master_input]
)
_login_inputs = (_channel_log_input(logins.RECENT_DAYS), customer_accounts)
_fresh_login_inputs = (_channel_log_input(1), customer_accounts)
_monthly_changes_input = ("account_changes", EventDateRange(month_so_far))
current_contacts = _step(
    "current_contacts",
    contacts.current_contacts,
    [
        *_master_inputs,
        _monthly_changes_input,
        ("channel_log", EventDateRange(month_so_far)),
    ],
    per_day=True,
)
daily_balances = _register_model(
    "daily_balances",
    balances.daily_balances,
    [_dated_net_input, "account_master"],
    previous=eve_of_first,
    felt_until=lambda day: month_start(day, 1),
    by_date=True,
)

# Scores for released accounts.
release_score = _register_model(
    "release_score",
    releases.release_score,
    [
        ("account_changes", EventDateRange(lookback_range(releases.WATCH_DAYS))),
        holders,
        _lists("low_income", "subsidy", "last_control", "remote_branch"),
    ],
)
_release_score_input = (release_score, lookback_range(releases.SCORE_LOOKBACK_DAYS))
release_score_high = _register_model(
    "release_score_high", releases.release_score_high, [release_score]
)
_external_score_input = (
    "model_scores",
    lambda days: days.shift(-releases.MODEL_DELAY_DAYS),
)
model_score_triage = _register_model(
    "model_score_triage",
    releases.model_score_triage,
    [_external_score_input, _release_score_input, status],
)

# Evening rules.
segment_cashout_early = _register_model(
    "segment_cashout_early",
    same_day.segment_cashout_early,
    [early_net_ledger, holders, status],
    splits=True,
)
pass_through_early = _register_model(
    "pass_through_early", same_day.pass_through_early, [early_net_ledger], splits=True
)
midnight_cashout_early = _register_model(
    "midnight_cashout_early",
    midnight.midnight_cashout_early,
    [(net_ledger, EventDateRange(lookback_range(1), loaded=so_far)), early_net_ledger],
)
paired_cashout_early = _register_model(
    "paired_cashout_early",
    pairs.paired_cashout_early,
    [(early_net_ledger, EventDateRange()), holders, status, _lists("early_listed")],
)
released_repeat_alert_early = _register_model(
    "released_repeat_alert_early",
    releases.released_repeat_alert_early,
    [
        segment_cashout_early,
        pass_through_early,
        midnight_cashout_early,
        _release_score_input,
        status,
    ],
)

# Morning rules.
_net_holder_status_inputs = (net_ledger, holders, status)
segment_cashout = _register_model(
    "segment_cashout",
    same_day.segment_cashout,
    [*_net_holder_status_inputs, (segment_cashout_early, so_far)],
    splits=True,
)
round_amount_cashout = _register_model(
    "round_amount_cashout",
    same_day.round_amount_cashout,
    _net_holder_status_inputs,
    splits=True,
)
pass_through = _register_model(
    "pass_through",
    same_day.pass_through,
    [net_ledger, (pass_through_early, day_before)],
    splits=True,
)
midnight_cashout = _register_model(
    "midnight_cashout",
    midnight.midnight_cashout,
    [
        (net_ledger, EventDateRange(lambda days: days.shift(-1).reach_back(1))),
        (midnight_cashout_early, day_before),
    ],
)
rapid_cashout = _register_model(
    "rapid_cashout", same_day.rapid_cashout, _net_holder_status_inputs, splits=True
)
paired_cashout = _register_model(
    "paired_cashout",
    pairs.paired_cashout,
    [
        _dated_net_input,
        holders,
        status,
        _lists("early_listed"),
        (paired_cashout_early, so_far),
    ],
)
_warning_lookback = EventDateRange(
    tuned=lambda limits=withdrawals.QuickLimits(): lookback_range(
        limits.warning_lookback_days
    )
)
quick_withdrawal = _register_model(
    "quick_withdrawal",
    withdrawals.quick_withdrawal,
    [
        (net_ledger, EventDateRange(lookback_range(2))),
        status,
        ("account_changes", _warning_lookback),
    ],
)
micro_reversals = _register_model(
    "micro_reversals", probing.micro_reversals, ["ledger"]
)
probe_deposit = _register_model(
    "probe_deposit",
    probing.probe_deposit,
    [_dated_net_input, holders, _lists("low_income")],
    tests=("txn_memo",),
)
small_in_out = _register_model(
    "small_in_out", pairs.small_in_out, [_dated_net_input, migrant_accounts]
)
_virtual_account_options = {
    "inputs": [net_ledger],
    "tests": ("is_102_act",),
    "splits": True,
}
virtual_account_burst = _register_model(
    "virtual_account_burst",
    virtual_accounts.virtual_account_burst,
    **_virtual_account_options,
)
virtual_account_drain = _register_model(
    "virtual_account_drain",
    virtual_accounts.virtual_account_drain,
    **_virtual_account_options,
)
_streak_net_input = (
    net_ledger,
    EventDateRange(
        tuned=lambda limits=withdrawals.SeniorLimits(): lookback_range(
            limits.days_running
        )
    ),
)
_notice_lookback = EventDateRange(
    tuned=lambda limits=withdrawals.SeniorLimits(): lookback_range(
        limits.quiet_days_after_notice
    )
)
senior_max_withdrawals = _register_model(
    "senior_max_withdrawals",
    withdrawals.senior_max_withdrawals,
    [
        _streak_net_input,
        holders,
        _monthly_changes_input,
        _lists(notified=_notice_lookback),
    ],
)
released_repeat_alert = _register_model(
    "released_repeat_alert",
    releases.released_repeat_alert,
    [
        segment_cashout,
        pass_through,
        midnight_cashout,
        _release_score_input,
        status,
        (released_repeat_alert_early, so_far),
    ],
)

# Link analysis on fund flows and contact details.
_hop_net_input = (net_ledger, lookback_range(counterparties.HOP_DAYS))
first_hop_counterparties = _register_model(
    "first_hop_counterparties",
    counterparties.first_hop_counterparties,
    [_hop_net_input, status, holders, _lists("partner", "low_income", "remote_branch")],
    per_day=True,
    tests=("txn_type",),
)
multi_hop_fund_trace = _register_model(
    "multi_hop_fund_trace",
    counterparties.multi_hop_fund_trace,
    [_hop_net_input, status],
    per_day=True,
)
recent_dealings = _register_model(
    "recent_dealings",
    counterparties.recent_dealings,
    [
        (
            net_ledger,
            EventDateRange(
                lambda days: counterparties.shared_counterparty_window(days.last),
                loaded=same_days,
            ),
        )
    ],
    previous=eve_of_first,
    leaps=True,
)
_counterparty_inputs = (
    recent_dealings,
    (
        net_ledger,
        EventDateRange(lookback_range(counterparties.SHARED_DAYS), loaded=afterwards),
    ),
)
counterparty_fan_in = _register_model(
    "counterparty_fan_in",
    counterparties.counterparty_fan_in,
    _counterparty_inputs,
    per_day=True,
)
shared_counterparties = _register_model(
    "shared_counterparties",
    counterparties.shared_counterparties,
    [*_counterparty_inputs, status],
    per_day=True,
)
designated_payee_links = _register_model(
    "designated_payee_links",
    counterparties.designated_payee_links,
    [
        ("payee_registrations", lookback_range(counterparties.PAYEE_DAYS)),
        "warning_flags",
    ],
    per_day=True,
)
warned_account_history = _register_model(
    "warned_account_history",
    counterparties.warned_account_history,
    [
        (net_ledger, EventDateRange(lookback_range(counterparties.HISTORY_DAYS))),
        "warning_flags",
    ],
    keep=Keep.INSERT_ABSENT,
    keys=warnings.ACCOUNT_DAY_KEYS,
)
partner_bank_referrals = _register_model(
    "partner_bank_referrals",
    counterparties.partner_bank_referrals,
    [
        (net_ledger, lookback_range(counterparties.REFERRAL_DAYS)),
        ("account_changes", EventDateRange()),
    ],
)
shared_contacts = _register_model(
    "shared_contacts",
    contacts.shared_contacts,
    [current_contacts, status],
    per_day=True,
)
account_rings = _register_model(
    "account_rings",
    rings.account_rings,
    [
        _channel_log_input(logins.RECENT_DAYS),
        current_contacts,
        _lists("allow_device"),
        status,
    ],
    per_day=True,
)

# Link analysis on IPs and devices, and the watchlists derived from it.
ip_payee_blacklist = _register_model(
    "ip_payee_blacklist",
    blacklist.new_blacklist_entries,
    [_channel_log_input(blacklist.TRANSFER_DAYS), status],
    keep=Keep.INSERT_ABSENT,
    keys=tuple(blacklist.ENTRY),
    previous=all_stored,
    cumulative=True,
)
blacklisted_ip_transfers = _register_model(
    "blacklisted_ip_transfers",
    blacklist.blacklisted_ip_transfers,
    [_channel_log_input(blacklist.TRANSFER_DAYS), (ip_payee_blacklist, so_far)],
    per_day=True,
)
trace_ip_device = _register_model(
    "trace_ip_device",
    tracing.trace_ip_device,
    [*_login_inputs, "warning_flags", _lists("allow_ip", "allow_device")],
)
shared_device_accounts = _register_model(
    "shared_device_accounts",
    tracing.shared_device_accounts,
    [*_login_inputs, trace_ip_device, status],
)

_incremental_options = {"per_day": True, "previous": eve_of_first, "watchlist": True}
risky_device_members = _register_model(
    "risky_device_members",
    registries.device_members,
    [shared_device_accounts, *_fresh_login_inputs],
    **_incremental_options,
)
risky_ip_members = _register_model(
    "risky_ip_members",
    registries.ip_members,
    [trace_ip_device, *_fresh_login_inputs, status],
    **_incremental_options,
)
risky_device_registry = _register_model(
    "risky_device_registry",
    registries.risky_device_registry,
    [risky_device_members, status],
    keep=Keep.UPSERT,
    keys=("table_date", "device_id"),
    watchlist=True,
)
risky_ip_registry = _register_model(
    "risky_ip_registry",
    registries.risky_ip_registry,
    [risky_ip_members, status],
    watchlist=True,
)
risky_device_activity = _register_model(
    "risky_device_activity",
    registries.risky_device_activity,
    [
        (risky_device_members, day_before),
        *_fresh_login_inputs,
        (status, lookback_range(1)),
    ],
    per_day=True,
    watchlist=True,
)
risky_ip_activity = _register_model(
    "risky_ip_activity",
    registries.risky_ip_activity,
    [
        (risky_ip_members, day_before),
        *_fresh_login_inputs,
        trace_ip_device,
        (status, lookback_range(1)),
    ],
    per_day=True,
    watchlist=True,
)

EVENING_LISTS = (
    segment_cashout_early,
    pass_through_early,
    midnight_cashout_early,
    paired_cashout_early,
    released_repeat_alert_early,
)

MORNING_LISTS = (
    net_ledger,
    daily_balances,
    segment_cashout,
    round_amount_cashout,
    pass_through,
    midnight_cashout,
    rapid_cashout,
    paired_cashout,
    quick_withdrawal,
    micro_reversals,
    probe_deposit,
    small_in_out,
    virtual_account_burst,
    virtual_account_drain,
    senior_max_withdrawals,
    release_score,
    release_score_high,
    released_repeat_alert,
    model_score_triage,
    first_hop_counterparties,
    shared_counterparties,
    designated_payee_links,
    warned_account_history,
    partner_bank_referrals,
    shared_contacts,
    ip_payee_blacklist,
    blacklisted_ip_transfers,
    trace_ip_device,
    shared_device_accounts,
    risky_device_registry,
    risky_ip_registry,
    risky_device_activity,
    risky_ip_activity,
)

ACCOUNT_RULES = (
    segment_cashout,
    round_amount_cashout,
    pass_through,
    midnight_cashout,
    rapid_cashout,
    paired_cashout,
    micro_reversals,
    probe_deposit,
    virtual_account_burst,
    virtual_account_drain,
    segment_cashout_early,
    pass_through_early,
    midnight_cashout_early,
    paired_cashout_early,
)
"""Rules that flag an account based only on its postings, once per run date."""
