"""The computations done the slow and obvious way, one series at a time, to check the jobs by."""

import math
import statistics

import numpy as np
import pandas as pd

STRATEGIES = ["mac", "dmac", "emac", "mr", "pt"]
SIGNAL_COLUMNS = [
    "price",
    "avg",
    "lavg",
    "stdev",
    "spread",
    "z_score",
    "signal",
    "position",
]
FEATURES = ["high", "low", "open", "close", "adj_close"]
EMPTY_PRICES = pd.Series([], index=pd.DatetimeIndex([], name="ts"), dtype=float)


def split_by_symbol(rows: pd.DataFrame, column: str = "price") -> dict[str, pd.Series]:
    return dict(list(rows.set_index("ts").sort_index().groupby("symbol")[column]))


def compute_rolling_stats(values: pd.Series, size: int) -> pd.DataFrame:
    """Mean, deviation and z-score, from each window on its own."""
    rows, numbers = [], values.to_numpy()
    for end, value in enumerate(numbers, start=1):
        window = numbers[max(end - size, 0) : end]
        window = window[~np.isnan(window)]
        avg = window[0] + np.mean(window - window[0]) if len(window) else math.nan
        stdev = np.std(window - window[0], ddof=1) if len(window) > 1 else math.nan
        stdev = 0.0 if stdev <= 1e-9 else stdev
        rows.append((avg, stdev, (value - avg) / stdev if stdev else math.nan))
    return pd.DataFrame(rows, values.index, ["avg", "stdev", "z_score"])


def engle_granger(price: pd.Series, partner: pd.Series) -> dict:
    """The cointegration test with a separate least-squares fit for every lag count."""
    y, x = (leg.to_numpy() for leg in price.align(partner, join="inner"))
    n = len(y)
    test = dict.fromkeys(["slope", "intercept", "lags", "tau", "p_value"], math.nan)
    test |= {"n": n, "cointegrated": False}
    if n < 2 or min(np.ptp(x), np.ptp(y)) <= 1e-9:
        return test
    test["slope"], test["intercept"] = np.polyfit(x, y, 1)
    e = y - test["intercept"] - test["slope"] * x
    if n <= 20:
        return test
    if 1 - e.var() / y.var() >= 0.99999851:
        return test | {"p_value": 0.0, "cointegrated": True}
    d = np.diff(e, prepend=math.nan)
    most = math.ceil(12 * (n / 100) ** 0.25)

    def fit(lags: int, first: int):
        t = np.arange(first, n)
        design = np.column_stack(
            [e[t - 1], *(d[t - lag] for lag in range(1, lags + 1))]
        )
        beta = np.linalg.lstsq(design, d[t])[0]
        return design, beta, np.sum((d[t] - design @ beta) ** 2)

    design, _, error = fit(most, most + 1)
    if np.linalg.matrix_rank(design) <= most or error < 1e-20:
        return test
    m = n - 1 - most
    lags = min(
        range(most + 1),
        key=lambda k: m * math.log(fit(k, most + 1)[2] / m) + 2 * (k + 1),
    )
    design, beta, error = fit(lags, lags + 1)
    tau = beta[0] / math.sqrt(
        error / (n - 2 - 2 * lags) * np.linalg.inv(design.T @ design)[0, 0]
    )
    if tau <= -2.62:
        g = 2.92 + 1.5012 * tau + 0.039796 * tau**2
    else:
        g = 2.1945 + 0.64695 * tau - 0.29198 * tau**2 - 0.042377 * tau**3
    p_value = (
        0.0 if tau < -18.86 else 1.0 if tau > 0.92 else statistics.NormalDist().cdf(g)
    )
    return test | {
        "lags": lags,
        "tau": tau,
        "p_value": p_value,
        "cointegrated": p_value <= 0.05,
    }


def signals(
    strategy: str,
    price: pd.Series,
    long: int,
    short: int,
    partner: pd.Series | None = None,
) -> pd.DataFrame:
    rows = price.to_frame("price")
    if strategy == "pt" and not engle_granger(price, partner)["cointegrated"]:
        rows[["avg", "stdev", "signal", "position"]] = 1
        return rows.reindex(columns=SIGNAL_COLUMNS)
    if strategy == "mac":
        rows["avg"] = compute_rolling_stats(price, long).avg
        is_long = price - rows.avg > 1e-9
    elif strategy == "dmac":
        rows["avg"], rows["lavg"] = (
            compute_rolling_stats(price, short).avg,
            compute_rolling_stats(price, long).avg,
        )
        is_long = rows.avg - rows.lavg > 1e-9
    elif strategy == "emac":
        rows["avg"] = price.ewm(span=long).mean()
        is_long = price - rows.avg > 1e-9
    else:
        if strategy == "pt":
            rows["spread"] = partner.reindex(price.index) - price
        rows = rows.join(
            compute_rolling_stats(rows.spread if strategy == "pt" else price, long)
        )
        is_long = rows.z_score >= 0.999999999
    rows["signal"] = is_long.astype(int)
    rows["position"] = rows.signal.diff()
    return rows.reindex(columns=SIGNAL_COLUMNS)


def ledger(
    price: pd.Series, signal: pd.Series, capital=100_000.0, order_size=1000
) -> pd.DataFrame:
    """An account, kept trade by trade."""
    rows = []
    cash = capital
    held = math.nan
    total = math.nan
    for quote, shares in zip(price, signal * order_size):
        traded, before = shares - held, total
        cash -= 0 if math.isnan(traded) else traded * quote
        held, total = shares, cash + shares * quote
        returns = total / before - 1 if abs(before) > 1e-6 else math.nan
        rows.append((quote, shares, traded, shares * quote, cash, total, returns))
    names = ["price", "shares", "traded", "holdings", "cash", "total", "returns"]
    return pd.DataFrame(rows, price.index, names)


def compute_account_metrics(account: pd.DataFrame) -> dict:
    deviation = account.returns.std()
    sharpe = (
        math.sqrt(252) * account.returns.mean() / deviation
        if deviation > 1e-12
        else math.nan
    )
    values = {"final_value": account.total.iloc[-1], "max_value": account.total.max()}
    return values | {"min_value": account.total.min(), "sharpe": sharpe}


def compare_strategies(
    price: pd.Series, partner: pd.Series | None, long=180, short=90, **money
) -> pd.DataFrame:
    """One series' report, with its winners."""
    report = pd.DataFrame(
        {"strategy": code}
        | compute_account_metrics(
            ledger(price, signals(code, price, long, short, partner).signal, **money)
        )
        for code in (STRATEGIES[:4] if partner is None else STRATEGIES)
    )
    for flag, figure in {
        "best_by_value": "final_value",
        "best_by_sharpe": "sharpe",
    }.items():
        report[flag] = (
            report[figure].round(6).rank(method="first", ascending=False) == 1
        )
    return report


def get_primary_partner_prices(
    pairs: list[dict], prices: pd.DataFrame
) -> dict[str, pd.Series]:
    """The prices of each symbol's first partner."""
    series = split_by_symbol(prices)
    latest_first = sorted(pairs, key=lambda pair: -pair["pair_id"])
    return {
        pair["symbol"]: series.get(pair["pair_symbol"], EMPTY_PRICES)
        for pair in latest_first
    }


def build_forecast_ledgers(
    forecast: pd.DataFrame, partners: dict[str, pd.Series], long=365, short=180, **money
) -> pd.DataFrame:
    """Every strategy's signals on predicted prices, with an account at each set of prices."""
    ledgers = []
    actual = split_by_symbol(forecast, "actual")
    for symbol, predicted in split_by_symbol(forecast, "predicted").items():
        for code in STRATEGIES if symbol in partners else STRATEGIES[:4]:
            rows = signals(code, predicted, long, short, partners.get(symbol)).drop(
                columns="price"
            )
            for arm, price in {"enhanced": predicted, "plain": actual[symbol]}.items():
                account = rows.join(ledger(price, rows.signal, **money))
                ledgers.append(account.assign(symbol=symbol, strategy=code, arm=arm))
    return pd.concat(ledgers).reset_index()


def arm_report(ledgers: pd.DataFrame) -> pd.DataFrame:
    keys = ["symbol", "strategy", "arm"]
    return pd.DataFrame(
        dict(zip(keys, key)) | compute_account_metrics(rows)
        for key, rows in ledgers.groupby(keys)
    )


def verdicts(ledgers: pd.DataFrame) -> pd.DataFrame:
    names = {
        "final_value": "value",
        "max_value": "max",
        "min_value": "min",
        "sharpe": "sharpe",
    }
    wide = arm_report(ledgers).pivot(index=["symbol", "strategy"], columns="arm")
    wide.columns = [f"{arm}_{names[figure]}" for figure, arm in wide.columns]
    is_worse = wide.enhanced_value.round(6) < wide.plain_value.round(6)
    wide["verdict"] = np.where(is_worse, "non enhanced strategy", "enhanced strategy")
    return wide.reset_index()


def _layers(weights: np.ndarray) -> list[np.ndarray]:
    w1, b1, w2, b2, w3, b3 = np.split(np.asarray(weights), [350, 420, 2870, 2905, 2940])
    return [w1.reshape(5, 70), b1, w2.reshape(70, 35), b2, w3, b3]


def predict(weights: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    w1, b1, w2, b2, w3, b3 = _layers(weights)
    return (
        np.maximum(np.maximum(rows[FEATURES].to_numpy() @ w1 + b1, 0) @ w2 + b2, 0) @ w3
        + b3
    )


def mean_squared_error(weights: np.ndarray, rows: pd.DataFrame) -> float:
    return ((predict(weights, rows) - rows.label) ** 2).mean()


def run_adam_steps(weights: np.ndarray, rows: pd.DataFrame, steps: int) -> np.ndarray:
    """Adam as published, on all rows at once."""
    x, m, v = rows[FEATURES].to_numpy(), 0, 0
    for t in range(1, steps + 1):
        w1, b1, w2, b2, w3, b3 = _layers(weights)
        h1 = np.maximum(x @ w1 + b1, 0)
        h2 = np.maximum(h1 @ w2 + b2, 0)
        d3 = 2 * (h2 @ w3 + b3 - rows.label.to_numpy()) / len(x)
        d2 = np.outer(d3, w3) * (h2 > 0)
        d1 = d2 @ w2.T * (h1 > 0)
        parts = [x.T @ d1, d1.sum(0), h1.T @ d2, d2.sum(0), h2.T @ d3, d3.sum()]
        g = np.concatenate([np.ravel(part) for part in parts])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
        weights = weights - 0.001 * math.sqrt(1 - 0.999**t) / (1 - 0.9**t) * m / (
            np.sqrt(v) + 1e-7
        )
    return weights
