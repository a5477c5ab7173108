"""Valuation checked against a direct, row-by-row reading of the rules in plain Python.

The brute force scans every quote for every question, so it only runs on sampled
ledgers and days; the Spark plans must agree with it exactly (up to float rounding).
"""

import datetime as dt
from collections import defaultdict

import pytest

from ledgerlens.config import ReportParams
from ledgerlens.plans import spending_reports

DAYS = [dt.date(2023, 1, 2), dt.date(2024, 2, 29), dt.date(2026, 6, 15)]


class Book:
    """Quotes and postings of the tables, with the rules spelled out naively."""

    def __init__(self, spark, folder):
        prices = spark.read.parquet(f"{folder}/prices.parquet").collect()
        cand = {}
        for p in prices:
            x = float(p.rate)
            for base, quote, rate, inv in ((p.base, p.quote, x, False), (p.quote, p.base, None if x == 0 else 1.0 / x, True)):
                if rate is None:
                    continue
                k = (p.ledger_id, base, quote, p.date)
                if k not in cand or (p.seq, not inv) > (cand[k][1], not cand[k][2]):
                    cand[k] = (rate, p.seq, inv)
        self.by_pair = defaultdict(list)
        for (scope, b, q, d), (rate, seq, _) in cand.items():
            self.by_pair[(b, q)].append((d, seq, rate, scope))
        self.ledgers = {r.ledger_id: r for r in spark.read.parquet(f"{folder}/ledgers.parquet").collect()}
        seen, self.postings = set(), []
        for p in spark.read.parquet(f"{folder}/postings.parquet").collect():
            if (p.ledger_id, p.txn_id, p.leg) not in seen:
                seen.add((p.ledger_id, p.txn_id, p.leg))
                self.postings.append(p)

    def day_quotes(self, ledger, b, q):
        best = {}
        for d, seq, rate, scope in self.by_pair.get((b, q), []):
            if scope is None or scope == ledger:
                if d not in best or seq > best[d][0]:
                    best[d] = (seq, rate)
        return best

    def r(self, ledger, b, q, day):
        if b == q:
            return 1.0
        quotes = self.day_quotes(ledger, b, q)
        ds = [d for d in quotes if d <= day]
        return quotes[max(ds)][1] if ds else None

    def bridge(self, ledger, x, target, day):
        best = None
        for (b, m) in list(self.by_pair):
            if b != x or m in (x, target):
                continue
            for t, (seq, v) in self.day_quotes(ledger, x, m).items():
                if t > day:
                    continue
                second = self.r(ledger, m, target, t)
                if second is not None:
                    cand = (t, m, v * second)
                    if best is None or (t, [-ord(c) for c in m]) > (best[0], [-ord(c) for c in best[1]]):
                        best = cand
        return best

    def side(self, p):
        lg = self.ledgers.get(p.ledger_id)
        a, l = (lg.assets_root, lg.liabilities_root) if lg else ("Assets", "Liabilities")
        root = p.account.split(":")[0]
        return "assets" if root == a else "liabilities" if root == l else None

    def networth(self, ledger, target, day):
        groups = defaultdict(float)
        for p in self.postings:
            if p.ledger_id == ledger and p.units is not None and p.date < day:
                s = self.side(p)
                if s:
                    groups[(s, p.currency, p.cost_currency)] += float(p.units)
        totals = {"assets": 0.0, "liabilities": 0.0}
        left = {k if k is not None and self.r(ledger, c, k, day) is not None else c for _, c, k in groups}

        def rate(x):
            found = self.r(ledger, x, target, day)
            if found is None and x in left and (b := self.bridge(ledger, x, target, day)):
                found = b[2]
            return found

        for (s, c, k), u in groups.items():
            value = rate(c)
            if value is None and k is not None:
                market, onward = self.r(ledger, c, k, day), rate(k)
                value = market * onward if market is not None and onward is not None else None
            if value is not None:
                totals[s] += u * value
        return totals


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def book(spark, folder):
    return Book(spark, folder)


def test_rate_as_of_matches_rules(spark, folder, book):
    rows = spending_reports.rate_as_of(spark, folder).collect()
    for row in rows[:: max(1, len(rows) // 400)]:
        want = book.r(row.ledger_id, row.currency, row.target, row.date)
        assert (row.rate is None) == (want is None)
        if want is not None:
            assert row.rate == pytest.approx(want, rel=1e-12)


def test_rate_closure_matches_breadth_first_search(spark, folder, book):
    from ledgerlens.plans import quality_reports

    params = ReportParams()
    got = {(r.ledger_id, r.base, r.quote): r for r in quality_reports.rate_closure(spark, folder, params).collect()}
    codes = {c for pair in book.by_pair for c in pair}
    for ledger in sorted(book.ledgers)[:3]:
        edges = defaultdict(dict)
        for (b, q) in book.by_pair:
            if b != q:
                rate = book.r(ledger, b, q, params.as_of)
                if rate is not None:
                    edges[b][q] = rate
        for start in sorted(codes):
            # Breadth-first search keeping, per node, the smallest list of intermediates.
            best = {start: ([], 1.0)}
            frontier = [start]
            hops = 0
            while frontier:
                hops += 1
                nxt = {}
                for node in frontier:
                    via, rate = best[node]
                    for q, er in edges.get(node, {}).items():
                        if q in best or q == start:
                            continue
                        cand = (via + [node] if node != start else via, rate * er)
                        if q not in nxt or cand[0] < nxt[q][0]:
                            nxt[q] = cand
                for q, v in nxt.items():
                    best[q] = v
                    row = got.pop((ledger, start, q))
                    assert (row.hops, row.via) == (hops, ">".join(v[0]))
                    assert row.rate == pytest.approx(v[1], rel=1e-9)
                frontier = sorted(nxt)
    assert not [k for k in got if k[0] in sorted(book.ledgers)[:3]]


def test_commodity_catalog_first_declaration_wins(spark, folder):
    from ledgerlens.plans import portfolio_reports

    decls = spark.read.parquet(f"{folder}/commodities.parquet").collect()
    ledgers = [r.ledger_id for r in spark.read.parquet(f"{folder}/ledgers.parquet").collect()]
    got = {(r.ledger_id, r.ticker): r for r in portfolio_reports.commodity_catalog(spark, folder).collect()}
    want = {}
    for lg in ledgers:
        for d in sorted((d for d in decls if d.ledger_id in (None, lg)), key=lambda d: (d.date, d.seq)):
            want.setdefault((lg, d.ticker), d.meta)
    assert set(got) == set(want)
    for k, meta in want.items():
        row = got[k]
        assert (row.name, row.asset_class, row.portfolio) == (meta.get("name", ""), meta.get("asset-class", ""), meta.get("portfolio", ""))
        rest = {a: b for a, b in meta.items() if a not in ("name", "asset-class", "portfolio", "filename", "lineno")}
        assert row.meta == (rest or None)


def test_payee_groups(spark, folder, book):
    import unicodedata

    from ledgerlens.plans import quality_reports

    def key(p):
        return " ".join(unicodedata.normalize("NFKC", p).split()).lower()

    groups = defaultdict(lambda: defaultdict(set))
    for p in book.postings:
        if p.payee is not None:
            groups[(p.ledger_id, key(p.payee))][p.payee].add(p.txn_id)
    got = {(r.ledger_id, r.payee_key): r for r in quality_reports.payee_normalize(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, spellings in groups.items():
        row = got[k]
        assert row.variants == len(spellings)
        assert row.transactions == len(set().union(*spellings.values()))
        assert row.spelling == min(spellings, key=lambda s: (-len(spellings[s]), s))


def _usd_market_then_direct(book, ledger, c, k, u, day):
    market = book.r(ledger, c, k, day) if k is not None else None
    if market is not None:
        onward = book.r(ledger, k, "USD", day)
        return None if onward is None else u * market * onward
    direct = book.r(ledger, c, "USD", day)
    return None if direct is None else u * direct


def test_holdings_match_rules(spark, folder, book):
    from ledgerlens.plans import portfolio_reports

    params = ReportParams()
    d = params.as_of
    catalog = {(r.ledger_id, r.ticker) for r in portfolio_reports.commodity_catalog(spark, folder).collect()}
    got = {(r.ledger_id, r.ticker): r for r in portfolio_reports.holdings(spark, folder, params).collect()}

    def r_usd(ledger, x):
        direct = book.r(ledger, x, "USD", d)
        if direct is None and (ledger, x) in catalog:
            b = book.bridge(ledger, x, "USD", d)
            direct = b[2] if b else None
        return direct

    groups = defaultdict(float)
    for p in book.postings:
        parts = p.account.split(":")
        if p.units is not None and parts[:2] == ["Assets", "Inversiones"]:
            groups[(p.ledger_id, p.currency, p.cost_currency)] += float(p.units)
    per = defaultdict(lambda: [0.0, 0.0])
    for (ledger, c, k), u in groups.items():
        v = r_usd(ledger, c)
        if v is not None:
            value = u * v
        else:
            market = book.r(ledger, c, k, d) if k is not None else None
            onward = r_usd(ledger, k) if k is not None else None
            value = u * market * onward if market is not None and onward is not None else 0.0
        per[(ledger, c)][0] += u
        per[(ledger, c)][1] += value
    want = {k: v for k, v in per.items() if round(v[0], 6) > 0}
    assert set(got) == set(want)
    for k, (units, value) in want.items():
        assert float(got[k].units) == pytest.approx(units, abs=1e-6)
        assert got[k].value == pytest.approx(value, rel=1e-9, abs=1e-6)
