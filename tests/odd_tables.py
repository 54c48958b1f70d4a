"""Generate a small test dataset in which most rows are edge cases.

All data is synthetic, including the malformed files and responses. Values are sampled from
short lists to produce duplicate keys, key collisions after normalisation and ties in every ranking.
"""

import csv
import io
import itertools
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tailfin.schemas import SCHEMAS
from tests.support import write_tables

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{BOM}"

BLANKS = [None, "", " ", f"\t{WIDE_SPACE}", "nan", " None ", "NaN"]
AIRLINES = ["Big Air"] * 8 + [
    "big air",
    f"Big{NBSP} Air",
    " Big Air\n",
    "Aéro",
    f"Ae{ACUTE}ro",
    "AERO",
    "Unknown",
]
AIRLINES += [
    'Sky, "Q"',
    "航空 🛫",
    "航空 ｚ",
    "L" * 256,
    "🛫" * 255,
    *(f"Wing {number}" for number in range(12)),
]
COUNTRIES = [
    "Élan",
    f"E{ACUTE}lan",
    "Elan",
    "élan",
    "Nord-Sud",
    "Nord–Sud",
    " Nord—Sud",
    "Ｏst",
    "Ost",
    "Twice",
]
COUNTRIES += ["Both", "Regionless", "Unlisted", "C" * 121]
REGIONS = [
    "Zéphyr",
    "Zéphyr",
    "ZEPHYR",
    "zéphyr ",
    "North",
    "North",
    "Unknown",
    "",
    " ",
    None,
]
TYPES = ["B738"] * 6 + [
    "b738",
    " B738\t",
    "A320",
    "C130",
    "P28A",
    "pa31",
    "BE36",
    "UH1",
    "MA60",
    "MA600",
]
TYPES += [
    "C421",
    "R44",
    "E190",
    "F16",
    "B738-X",
    "ZZZZ",
    "\\N",
    "T" * 33,
    *(f"Q{number:02d}" for number in range(40)),
]
SIZES = [
    "12",
    " 12.5 ",
    "-2.5",
    "+3",
    ".5",
    "7.",
    "1e3",
    "1e999",
    "2147483647.5",
    "1,204",
    "9d",
    "0x10",
    "١٢",
    "inf",
]
MODEL_KEYS = [
    "A21N",
    "a319",
    "Aïrbus A320",
    " B738",
    "B739",
    "B734",
    "B748",
    "crj9",
    "ATR 72-600",
]
MODEL_KEYS += [
    "U2",
    "U2\n",
    "HAWKER",
    "EC35",
    "C172",
    "C5",
    "E195",
    "DH8D",
    "Learjet 75",
    "Ｂ738",
    "",
    None,
]
MAKERS = [
    "Airbus",
    "AÍRBUS Hélicopters",
    " Airbus",
    "boeing co",
    "Atrium",
    "Embraer",
    "Bombardier",
    "Other",
    "",
    None,
]
YEARS = [
    None,
    None,
    -1,
    0,
    1899,
    1900,
    1949,
    1950,
    2009,
    2010,
    2014,
    2015,
    2015,
    2026,
    2027,
    9999,
]
NAMES = [
    "Boeing 737-800",
    "Boeing 737-800 (winglets)",
    f" Boeing 737-800{NBSP}(a)(b) ",
    "Boeing 7 - - 7",
]
NAMES += [
    "(remark only)",
    "Airbus A330-900",
    "Open (bracket",
    "Bell ",
    "Bell 206",
    "Navy Cessna",
    "Lockheed X",
]
NAMES += [
    f"Model {number}{suffix}"
    for number in range(12)
    for suffix in ("", " (early)", " (late)")
]
TIMES = ["+1994-05-00T00:00:00Z", "+2016-01-01T00:00:00Z", "+1850-00-00T00:00:00Z"]
TIMES += ["+12001-00-00", "é1999 _1998 2003", 1994]
LEADS = ["Built 1950; FIRST FLEW IN 19876, reintroduced in 1990."]
LEADS += ["Its maiden flight was in 2001. First flight in 2002."]
LEADS += ["It entered service in 1899 and entered service in  2004."]
LEADS += ["K1894, é1999 and 2002s; then 2011.", "", "None.", 2020]
ENTITY_IDS = [f"E{number}" for number in range(30)] + ["a.b", "x'\"[0]", "7"]
TITLES = [f"Article {number}" for number in range(12)]


def write_empty_tables(data_dir: Path) -> str:
    return write_tables(
        data_dir, **{name: [] for name in SCHEMAS if name != "type_inventory"}
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        data_dir,
        **{
            name: getattr(generator, name)()
            for name in SCHEMAS
            if name != "type_inventory"
        },
    )


class _EdgeCaseGenerator(random.Random):
    def rows(
        self, count: int, key_column: str | None = None, **choices: list
    ) -> list[dict]:
        """Generate random rows; ``key_column`` values are unique, unordered, partly negative and wider than 32 bits."""
        ids = [
            number * 2**33 + 1
            for number in self.sample(range(-count, 3 * count), count)
        ]
        values = [
            {name: self.choice(options) for name, options in choices.items()}
            for _ in ids
        ]
        return [
            {key_column: row_id, **row} if key_column else row
            for row_id, row in zip(ids, values)
        ]

    def moments(self) -> list[datetime]:
        midnights = [datetime(2026, 3, 2, tzinfo=UTC), datetime(1970, 1, 1, tzinfo=UTC)]
        return [
            day + timedelta(microseconds=offset)
            for day in midnights
            for offset in (-1, 0, 5 * 10**10)
        ]

    def fleet_raw(self) -> list[dict]:
        return self.rows(
            2500,
            "row_id",
            carrier=AIRLINES + BLANKS,
            country_name=COUNTRIES + BLANKS[:3],
            aircraft_model=TYPES + BLANKS,
            tail_number=[f"N-{number}" for number in range(90)]
            + ["B738", "n-1", " N-1 ", "R" * 33]
            + BLANKS,
            serial_number=["007", "1  2", *BLANKS],
            nb_aircraft=SIZES + BLANKS,
            company=["Holding", None],
            scraped_at=[*self.moments(), None],
        )

    def fleet_workbooks(self) -> list[dict]:
        return [{"sheet_id": 1, "content": None}, {"sheet_id": 2, "content": b""}]

    def fleet_records(self) -> list[dict]:
        return self.rows(
            4000,
            "id",
            airline_name=AIRLINES + BLANKS[:4] * 2,
            country=COUNTRIES[:5] + BLANKS[:3],
            region=REGIONS,
            aircraft_type=TYPES + BLANKS[:4],
            registration=["N-1", "N-2", "", None],
            total_fleet_size=[1, -5, None],
            model_key=MODEL_KEYS,
            manufacturer=MAKERS,
            entry_year=YEARS,
            model_name=["Kept name", *BLANKS[:4]],
        )

    def airline_profiles(self) -> list[dict]:
        shares = [
            0.0,
            -0.0,
            0.25,
            0.25,
            0.5,
            1.0,
            -0.1,
            1.7,
            math.nan,
            math.inf,
            -math.inf,
            None,
        ]
        profiles = self.rows(
            700,
            "profile_id",
            airline_name=[*AIRLINES[7:], None],
            region=REGIONS,
            fleet_size=[None, -3, 4, 5, 5, 5, 6, 7, 20, 199, 200, 201, 4000],
            diversity_score=[None, 0, 1, 1, 2, 3, 40],
            modernity_index=shares,
            new_gen_share=shares,
            cluster_label=[None, -1, 0, 0, 0, 1, 2, 3],
        )
        singleton_profiles = [
            {"profile_id": 0, "fleet_size": 9, "cluster_label": 17},
            {"profile_id": 2, "region": "Tiny"},
        ]
        return profiles + singleton_profiles

    def country_regions(self) -> list[dict]:
        pairs = [
            (f"E{ACUTE}lan ", "North"),
            ("Elan", " South "),
            ("Nord–Sud", "North"),
            ("Ost", ""),
            (None, "North"),
        ]
        pairs += [
            ("Twice", "East"),
            ("Twice", "East"),
            ("Both", "West"),
            (f"{NBSP}Both", "East"),
            ("Both", None),
        ]
        pairs += [
            ("Regionless", None),
            ("Regionless", None),
            ("élan", "R" * 41),
            ("", "North"),
            (" ", "South"),
        ]
        return [{"country": country, "region": region} for country, region in pairs]

    def aircraft_models(self) -> list[dict]:
        types = self.sample(sorted(set(TYPES)), 50)
        details = self.rows(
            50,
            model_name=NAMES + BLANKS[:4] * 3,
            manufacturer=MAKERS,
            source=["s", None],
        )
        years = itertools.cycle([*YEARS, 40000])
        return [
            {"aircraft_type": code, "entry_year": next(years), **row}
            for code, row in zip(types, details)
        ]

    def type_patches(self) -> list[dict]:
        codes = [*TYPES, "NOBODY", *BLANKS[:4]]
        return self.rows(
            45, "line_no", aircraft_type=codes, model_name_manual=NAMES + BLANKS[:4]
        )

    def type_exclusions(self) -> list[dict]:
        return [{"aircraft_type": code} for code in ["zzzz ", "ZZZZ", "PA31", None, ""]]

    def year_cache(self) -> list[dict]:
        entries = [
            ("Model 1", 1, None),
            ("Model 2", None, "old"),
            ("Model 3", None, None),
            ("model 4", 1990, "old"),
        ]
        entries += [
            ("Unasked", None, None),
            ("", 1980, "old"),
            ("Bell 206", 2016, "old"),
        ]
        entries += [(f"Model {number}", None, "old") for number in range(5, 9)]
        return [dict(zip(SCHEMAS["year_cache"].names, entry)) for entry in entries]

    def fleet_sheets(self) -> list[dict]:
        headers = [
            ["Operator", "Aircraft Type", "Tail-Number", "Nation", "Fleet/Size", "MSN"],
            [
                " carrier ",
                "company",
                "MODEL",
                "type",
                "a - b",
                "",
                'Notes, "free"\ntext',
            ],
            ["reg", "aircraft  model", f"{NBSP}Airline_Name"],
            ["who", "what"],
            ["airline"],
        ]
        values = [*AIRLINES[7:18], "B738", "12.0", "NA", "null", " NA", "nan", ""]
        values += ["two\r\nlines", '"', 'say ""hi""', "a\\"]
        texts = [
            None,
            "",
            BOM,
            "\n\r\n",
            '""',
            "airline,type",
            'airline,type\n6" Air,B738\n \n""\nLast,"A320"',
        ]
        for _ in range(40):
            stream = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_ending = self.choice(["\n", "\r\n"])
            records = [
                self.choices(values, k=self.randrange(9))
                for _ in range(self.randrange(15))
            ]
            csv.writer(stream, quoting=quoting, lineterminator=line_ending).writerows(
                [self.choice(headers), *records]
            )
            texts.append(
                self.choice(["", BOM, f"{BOM}\r\n", "\n\n"]) + stream.getvalue()
            )
        return [
            {**row, "csv_text": text}
            for row, text in zip(self.rows(len(texts), "sheet_id"), texts)
        ]

    def type_name_files(self) -> list[dict]:
        files = [
            ("json", None),
            ("lines", None),
            ("JSON", '[{"icaoCode": "CASE", "description": "x"}]'),
        ]
        for _ in range(14):
            elements = self.rows(
                5,
                icaoCode=[*TYPES, " q07 ", "AB", 737, None],
                description=[*NAMES, *BLANKS[:4], 5],
            )
            files.append(
                ("json", self.damaged([*elements, "text", None, [elements[0]], {}]))
            )
        for _ in range(8):
            templates = ['"{}","S","{}"', "{} , S,{},more", '"{}, mark ""2""",S,"{}']
            templates += ['"{}","{}"', '{},"S,{}', '"",,{1}', ""]
            lines = [
                self.choice(templates).format(
                    self.choice(NAMES), self.choice([*TYPES, ""])
                )
                for _ in range(6)
            ]
            files.append(("lines", self.choice(["\n", "\r\n", "\r"]).join(lines)))
        id_rows = self.rows(len(files), "file_id")
        return [
            {**row, "file_kind": kind, "file_text": text}
            for row, (kind, text) in zip(id_rows, files)
        ]

    def type_web_tables(self) -> list[dict]:
        headers = [
            ["ICAO type", "Model"],
            ["Type Designator", "Name", "ICAO"],
            [None, "icao", "aircraft"],
        ]
        headers += [["ICAO", "Seats"], ["Code", "Name"], [], None]
        tables = self.rows(
            40, "table_id", page_id=[*range(12), 2**40], headings=headers
        )
        names = [*NAMES, *TYPES[-9:], *BLANKS[:4]]
        for table in tables:
            rows = [
                [self.choice([*TYPES, None]), self.choice(names), "Third"]
                for _ in range(5)
            ]
            table["cells"] = self.choice(
                [None, [], *[[None, *(row[: self.randint(1, 4)] for row in rows)]] * 8]
            )
        return tables

    def lookup_responses(self) -> list[dict]:
        def make_search_response(_: str) -> dict:
            hit = {"id": self.choice(ENTITY_IDS)}
            return {
                "search": self.choice(
                    [
                        *[[hit]] * 24,
                        [],
                        [{"id": ""}, hit],
                        [{"id": 7}],
                        [None],
                        hit,
                        None,
                    ]
                )
            }

        def make_claim() -> object:
            time_claim = {
                "mainsnak": {"datavalue": {"value": {"time": self.choice(TIMES)}}}
            }
            return self.choice(
                [
                    *[[time_claim]] * 4,
                    [{"mainsnak": None}, time_claim],
                    [],
                    time_claim,
                    None,
                    "1999",
                ]
            )

        def make_entity_response(entity_id: str) -> dict:
            title = self.choice([*TITLES, f" {TITLES[0]}{NBSP}", "", 5, None])
            claims = {
                property_id: make_claim() for property_id in ("P571", "P729", "P606")
            }
            body = {"claims": claims, "sitelinks": {"enwiki": {"title": title}}}
            return {
                "entities": self.choice(
                    [
                        *[{entity_id: body}] * 16,
                        {"other": body},
                        {entity_id: None},
                        [],
                        "{}",
                    ]
                )
            }

        def make_summary_response(_: str) -> dict:
            return {"extract": self.choice(LEADS + LEADS[:2] * 2)}

        requests = [
            ("search", key.strip(), make_search_response)
            for key in [*NAMES, "Airbus A330neo", "Boeing 737 800"]
        ]
        requests += [("entity", key, make_entity_response) for key in ENTITY_IDS] + [
            ("Entity", "E1", make_entity_response)
        ]
        requests += [
            ("summary", key.replace(" ", "_"), make_summary_response)
            for key in [*TITLES, ""]
        ]
        responses = self.rows(
            260,
            "response_id",
            http_status=[200] * 20 + [404, 503, None],
            fetched_at=self.moments(),
        )
        for row, (kind, key, make_response) in zip(
            responses, self.choices(requests, k=len(responses))
        ):
            row.update(
                lookup_kind=kind,
                request_key=key,
                response_text=self.damaged(make_response(key)),
            )
        return responses + responses[:10]

    def damaged(self, value: object) -> str | None:
        """Serialise ``value`` as JSON, occasionally corrupting it (e.g. truncation, trailing data, extra nesting)."""
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        corrupt_variants = [
            None,
            "",
            text[:-1],
            text + " junk",
            text + ",1]",
            text + text,
            json.dumps(text),
            f"[{text}]",
        ]
        return self.choice(
            [*[f" {text}\n"] * 50, *corrupt_variants, text.replace('"', "'")]
        )
