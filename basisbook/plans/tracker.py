"""Run the end-to-end tracker pipeline as a single job."""

from basisbook.operators.calendar import ReportingWindow
from basisbook.plans.market import MarketInputs, refresh_market
from basisbook.plans.portfolio import build_portfolio
from basisbook.plans.setup import init_store
from basisbook.sources.store import Store


def refresh_and_revalue(
    store: Store,
    inputs: MarketInputs,
    window: ReportingWindow,
    run_id: str | None = None,
) -> None:
    """Initialize the store, refresh its market data, and value all portfolios at the new prices."""
    init_store(store)
    refresh_market(store, inputs, run_id)
    build_portfolio(store, window, run_id)
