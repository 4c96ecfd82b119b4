"""Generate small synthetic input tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates and key collisions are common. Nullable
columns often contain nulls, and strings include quotes, line breaks, unusual whitespace and rare
characters. Measures are multiples of 0.25, so floating-point sums are exact in any order.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast import Months
from panelcast.sources.schemas import (
    FACT_KEY,
    QUARTERLY_MEASURES,
    REQUIRED_COLUMNS,
    SCHEMAS,
    quarter_column,
)

Row = dict[str, object]

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "tab\t",
        "wide\u3000",
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
    ),
    *("a,b", "a|b", '"', '""', 'say "hi"', '"opens', "back\\slash\\", "#hash"),
    *("null", "007", "𠮷𩸽 é€"),
]

_CITIES = {
    "玄京": ["玄京"],
    "沧浦": ["沧浦"],
    "炎岭": ["焰州", "甲"],
    "碧屿": ["乙"],
    "樾原": ["樾宁", "丙"],
    "霁川": ["霁州"],
    "远": ["丁", "戊", "己", "丙"],
}
_SUBSTANCES = [
    ("C07A0", "BETA"),
    ("C08A0", "CALCIUM"),
    ("C09D3", "SARTAN"),
    ("C01D0", "TAVOMEZINE"),
    ("C05C0", "VEIN"),
    ("V03B0", "HERB"),
    ("A10S2", "GLP"),
    ("A10C1", "INSULIN"),
]
_MARKETS = {
    "BETA": ["HTN", "IHD"],
    "CALCIUM": ["HTN", "IHD"],
    "SARTAN": ["HTN"],
    "TAVOMEZINE": ["IHD"],
    "VEIN": ["Venous Disease"],
    "HERB": ["Venous Disease"],
    "GLP": ["Diabetes"],
    "INSULIN": ["Diabetes"],
}
_PACK_IDS = """
    0060212 0243304 1065108 3145210 4777502 0647002 7000002 8000002
    0060206 0243306 1065102 3145208 5890602 6489502 70000021 8000004
""".split()
_PACKS = dict(zip(_PACK_IDS, _SUBSTANCES * 2))
_PRODUCTS = [
    "ALPHA              J1J",
    "J1J BETA           XYZ",
    "GAMMA              XYZ",
    "AB",
    "",
]
_DESCRIPTIONS = [
    *["TAB SC 5MG  28", "CAP 0.5G 7", "OINT\t10G 1", "AMP\u30002ML\u300010.5"] * 4,
    *["TAB", "5MG", "TAB 5MG ", "LIQ ５ML 3", "TAB 1234567890", " 1\n2", ""],
]
_MONTHS = Months("201701", "202010").labels
_QUARTERS = {
    "pack_audit": Months("201610", "202009").quarters,
    "price_overrides": Months("201801", "202009").quarters,
}


def write_table(folder: Path, table_name: str, rows: list[Row]) -> None:
    """Write an input table as Parquet, filling missing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    for column in _quarter_columns(table_name):
        schema = schema.append(pa.field(column, pa.float64()))
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet")


def write_tables(folder, **tables) -> str:
    """Write all input tables with row numbers; omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = [
            {"row_no": row_no, **row}
            for row_no, row in enumerate(tables.get(table_name, []))
        ]
        write_table(folder, table_name, rows)
    return str(folder)


def write_dirty_tables(folder: Path, seed: int) -> None:
    """Write all input tables in random row order, with duplicates, nulls and row number gaps."""
    generator = _TableGenerator(seed)
    for table_name, schema in SCHEMAS.items():
        rows = getattr(generator, table_name)()
        required_columns = REQUIRED_COLUMNS.get(table_name, [])
        if table_name == "panel_facts":
            required_columns = [*required_columns, *FACT_KEY]
        else:
            rows += generator.sample(rows, len(rows) // 8)
        rows = [
            {
                k: v
                for k, v in row.items()
                if k in required_columns or generator.random() > 0.03
            }
            for row in rows
        ]
        if schema.names[0].endswith("_no"):
            for row, row_no in zip(
                rows, generator.sample(range(3 * len(rows)), len(rows))
            ):
                row[schema.names[0]] = row_no
        generator.shuffle(rows)
        write_table(folder, table_name, rows)


def _quarter_columns(table_name: str) -> list[str]:
    measures = QUARTERLY_MEASURES.get(table_name, ())
    return [
        quarter_column(measure, quarter)
        for measure in measures
        for quarter in _QUARTERS[table_name]
    ]


def _month_to_quarter(month: str) -> str:
    return Months(month, month).quarters[0]


class _TableGenerator(random.Random):
    """Seeded data generator with one method per table that returns the table's rows."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        provinces = list(_CITIES)
        self.facilities = [
            self._facility(n, provinces[n % len(provinces)]) for n in range(140)
        ]
        self.panel = [
            facility
            for facility in self.facilities[:42]
            if facility["province"] != "远"
        ]
        self.sales = [
            sale
            for n, facility in enumerate(self.panel)
            for sale in self._sales(n, facility)
        ]

    def _facility(self, index: int, province: str) -> Row:
        name = self.choice(
            [f"站{index}服务站", f"院{index}", f"院{index}{self.text()}", "同名"]
        )
        return {
            "facility": f"F{index:07}",
            "hospital": name,
            "province": province,
            "city": self.choice(_CITIES[province]),
            "district": self.choice(
                "东南西北中" if index < 42 else "东南西北中上下左右"
            ),
        }

    def _sales(self, index: int, facility: Row) -> list[Row]:
        months = self.choice([_MONTHS, _MONTHS, _MONTHS, _MONTHS[14:], _MONTHS[:30]])
        if facility["province"] == "沧浦":
            months = _MONTHS[:15]
        if facility["province"] == "炎岭" and index < 12:
            months = _MONTHS[:33] + _MONTHS[42:]
        pack_ids = self.sample([*_PACKS, None], 5)
        return [
            {
                **facility,
                "month": month,
                "packid": packid,
                "units": self.size(),
                "amount": self.size(),
            }
            for month in months
            for packid in pack_ids
            if self.random() < 0.55
        ]

    def size(self) -> float:
        return self.choice([2.5, 10.0, 10.0, 20.0, 40.0, self.randrange(1, 800) / 4])

    def signed(self) -> float:
        return self.choice([0.0, -10.0, *(self.size() for _ in range(8))])

    def text(self) -> str:
        return self.choice(EDGE_CASE_TEXTS)

    def code(self, packid: str | None) -> str | None:
        return packid and self.choice([packid, packid.lstrip("0")])

    def _pack(self, packid: str) -> Row:
        atc4, molecule = (
            _PACKS[packid] if self.random() < 0.9 else self.choice(_SUBSTANCES)
        )
        default_product = _PRODUCTS[int(packid) % 3]
        return {
            "packid": packid,
            "corp": self.choice(["ONE, LTD", "TWO", self.text()]),
            "mnf_type": self.choice("LIJ"),
            "atc3": atc4[:4],
            "atc4": atc4,
            "molecule": molecule,
            "product": self.choice([*[default_product] * 12, *_PRODUCTS]),
            "product_cn": self.choice(["甲药", "乙药", None, self.text()]),
            "pack_desc": self.choice(_DESCRIPTIONS),
            "route": self.choice(
                ["口服固体", "口服固体长效", "外用制剂", "注射用药", None]
            ),
        }

    def panel_facts(self) -> list[Row]:
        first_facility_id = self.panel[0]["facility"]
        cloned_sales = [
            {**sale, "facility": "TWIN"}
            for sale in self.sales
            if sale["facility"] == first_facility_id
        ]
        return [
            {
                **sale,
                "sale_year": sale["month"][:4],
                "sale_quarter": _month_to_quarter(sale["month"]),
                "sale_month": sale["month"],
                "market": market,
                "amount": sale["amount"]
                + (market == "IHD" and sale["month"].endswith("5")),
            }
            for sale in self.sales + cloned_sales
            for market in _MARKETS[_PACKS.get(sale["packid"], _SUBSTANCES[4])[1]]
        ]

    def raw_feed(self) -> list[Row]:
        return [self._line(sale) for sale in self.sales if sale["province"] != "沧浦"]

    def _line(self, sale: Row) -> Row:
        in_capital = sale["province"] == "玄京"
        month = sale["month"]
        atc4, molecule = _PACKS.get(sale["packid"], _SUBSTANCES[4])
        landing_month = (
            Months(month, month).shifted(self.choice([1, 1, 2, 3, 4, 9])).first
        )
        feeds = ["city"] if sale["city"] == "焰州" else ["main", "venous", "forecast"]
        hospital_names = [sale["hospital"]] * 20 + [f" {sale['hospital']}", self.text()]
        jitter = timedelta(microseconds=self.choice([-1, 0, 0, 86_400_000_000 - 1]))
        return {
            **sale,
            "feed": self.choice(feeds),
            "landed_at": datetime.strptime(landing_month, "%Y%m").replace(tzinfo=UTC)
            + jitter,
            "sale_year": int(month[:4]),
            "sale_quarter": _month_to_quarter(month),
            "sale_month": int(month),
            "province": sale["province"]
            + self.choice(["", *["市" if in_capital else "省"] * 4]),
            "city": self.choice(
                [sale["city"], "市辖区" if in_capital else sale["city"] + "市"]
            ),
            "hospital": self.choice(hospital_names),
            "atc4": atc4,
            "molecule": molecule,
            "packcode": self.code(sale["packid"]),
            "price": self.choice([0.0, 0.5, 2.0, 2.0, 4.0]),
            "volume": self.choice([None, self.signed(), self.size()]),
            "amount": self.signed(),
        }

    def coded_feed(self) -> list[Row]:
        return [
            {
                "sale_month": self.choice(
                    [sale["month"]] * 20 + ["201713", "2017-6", "20"]
                ),
                "facility": self.choice(
                    [sale["facility"]] * 12 + ["#N/A", "X0000015", "X0000011"]
                ),
                "packcode": self.code(sale["packid"]),
                "units": self.signed(),
                "amount": self.signed(),
            }
            for sale in self.sales
            if sale["province"] == "沧浦"
        ]

    def facility_list(self) -> list[Row]:
        relocated = [
            {**facility, "district": "外"} for facility in self.sample(self.panel, 8)
        ]
        name_collisions = [
            {
                **self.choice(self.panel),
                "facility": self.choice(self.facilities)["facility"],
            }
            for _ in range(8)
        ]
        return [
            {
                **facility,
                "alias_name": self.choice(
                    [None, None, "同名", "别名", facility["hospital"]]
                ),
            }
            for facility in self.facilities + relocated + name_collisions
        ]

    def facility_universe(self) -> list[Row]:
        return [
            {
                **facility,
                "province": facility["province"] + self.choice(["", "省"]),
                "city": self.choice(
                    [facility["city"], facility["city"] + "市", "市" + facility["city"]]
                ),
                "district": self.choice([facility["district"]] * 8 + ["外"]),
                "drug_income": self.choice([0.0, -5.0, *[10.0, 20.0, 30.0, 50.0] * 5]),
            }
            for facility in self.facilities[1:] + self.sample(self.facilities, 10)
        ]

    def deliveries(self) -> list[Row]:
        return [self._delivered(self.choice(_PACK_IDS)) for _ in range(900)]

    def _delivered(self, packid: str) -> Row:
        province = self.choice(["National", "沧浦", "沧浦", "樾原", "远"])
        period_type = self.choice(["QTR", "QTR", "MAT"])
        quarter = self.choice(["2017Q4", "2018Q4", "2019Q3", "2020Q3"])
        return {
            **self._pack(packid),
            "delivery_id": self.choice([2, 3, 10, 11]),
            "channel": self.choice(["CHC", "CHC", "CHS"]),
            "province": province,
            "city": self.choice(_CITIES.get(province, [province])),
            "period_type": period_type,
            "period_label": quarter if period_type == "QTR" else period_type + quarter,
            "market": self.choice([*_MARKETS[_PACKS[packid][1]] * 3, "OAD"]),
            "packcode": self.code(packid),
            "class2": self.choice(["TCM", "ANTI-HTN", "DPP-IV", "BB", self.text()]),
            "class3": self.choice([None, None, "ARB PLAIN", "BIGUANIDE", ""]),
            **{column: self.signed() for column in ("amount", "units", "dosage_units")},
        }

    def city_list(self) -> list[Row]:
        cities = [city for cities in _CITIES.values() for city in cities]
        return [
            {
                "city": city,
                "city_tier": self.choice([None, 1.0, 1.0, 2.0]),
                "city_en": self.text(),
            }
            for city in self.choices(cities, k=16)
        ]

    def market_defs(self) -> list[Row]:
        return [
            {
                "atc3": atc4[:4],
                "molecule": molecule,
                "market": market,
                "drug_kind": self.choice(["西药", "中药"]),
                "product": self.choice(
                    [None, None, "GAMMA                 XYZ", *_PRODUCTS]
                ),
                "mat_amount": self.signed(),
            }
            for atc4, molecule in [
                *_SUBSTANCES,
                ("C02A0", "UNSOLD"),
                ("C07A0", "beta "),
            ]
            for market in [*_MARKETS.get(molecule, ["HTN"]), None, None]
        ]

    def pack_audit(self) -> list[Row]:
        columns = _quarter_columns("pack_audit")
        return [
            {**self._pack(packid), **{column: self.signed() for column in columns}}
            for packid in _PACK_IDS[1:] + self.sample(_PACK_IDS, 4)
        ]

    def pack_master(self) -> list[Row]:
        return [
            {
                **self._pack(packid),
                "edition": self.choice([1, 2]),
                "packid": self.choice(
                    [packid, packid, "禁用" + packid, packid + "禁用"]
                ),
                **{
                    column: self.text()
                    for column in ("corp_cn", "atc3_cn", "molecule_cn")
                },
            }
            for packid in self.choices(_PACK_IDS, k=44)
        ]

    def award_sheets(self) -> list[Row]:
        date_serials = [
            "43831",
            " 43500.75 ",
            "43100",
            "0",
            "999999",
            "1234567",
            "43831.",
            "四月",
            "4\n",
        ]
        pack_formats = ["{}", "{}", " {} ", "00{}", "{}.0", "{}.5", "{}\n", "0", "待定"]
        return [
            {
                "sheet": self.randint(1, 4),
                "province": self.choice([*_CITIES, "樾原省"]),
                "pack_text": self.choice(pack_formats).format(
                    self.code(self.choice(_PACK_IDS[:10]))
                ),
                "award_serial": self.choice(date_serials),
                "start_serial": self.choice(date_serials),
            }
            for _ in range(60)
        ]

    def price_overrides(self) -> list[Row]:
        columns = _quarter_columns("price_overrides")
        return [
            {
                **self._pack(packid),
                "channel": "CHC",
                "city": self.choice(["National", "沧浦", "樾宁"]),
                "market": self.choice(_MARKETS[_PACKS[packid][1]]),
                **{
                    column: self.choice([None, 0.0, 0.25, 2.0, 4.0, 3.0])
                    for column in columns
                },
            }
            for packid in self.choices(_PACK_IDS, k=40)
        ]
