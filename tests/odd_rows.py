"""Edge-case rows to append to the sample tables. All data, including the corrupted text, is synthetic."""

import math
from datetime import datetime
from itertools import count

from tests.support import CLAIM_HEADER, make_claim, make_claim_line

_ids = count(-(2**62), 3)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
KELVIN_SIGN = "\N{KELVIN SIGN}"

# These two characters sort in opposite order by code point and by UTF-16 code unit.
HIGH_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{SLIGHTLY SMILING FACE}"

ZIPS = [
    "",
    " ",
    "+",
    "-12",
    "+1234",
    "0",
    "99999",
    f"{NO_BREAK_SPACE}99999\n",
    "000000",
    f"501{EM_SPACE}",
    "K1A",
]
STREETS = [
    "",
    " ",
    ".",
    HIGH_LETTER,
    EMOJI,
    "7 Oak St",
    "7 oak st.",
    " 7  OAK ST",
    "7 Oak Sx",
    "7 Oak Sxx",
    "8 Oak St",
]
STREETS += [
    f"7 Oak S{EMOJI}",
    "7 Aok St",
    "9 " + "long " * 30 + "a",
    "9 " + "long " * 30 + "b",
]
CODES = ["", " ", "y4100", "Y4100 ", HIGH_LETTER, EMOJI, 'q"\\', "73210", "73210 "]

REPLIES = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '"text"',
    '["A": "x [y]"]',
    '[{"A": "in an array"}]',
    '```json\n{"A": "fenced", "": "empty key"}\n```',
    '```\n{"A": "untagged"}\n```',
    '```JSON {"A": "wrong case"}```',
    '{"B": "closing fence only"}```',
    f'{NO_BREAK_SPACE}{{"C": "mixed brackets"]{EM_SPACE}',
    '{"D": "first", "E": "kept", "D": null}',
    '{"F": true, "G": [1, {"x": null}], "H": 12, "\\u0049": "line\\nbreak \\ud83d\\ude42"}',
    '{"J": ["' + "word " * 20 + '"], "K": "[' + "word " * 20 + ']"}',
    "{'A': 'single quotes'}",
    '{"A": "comma",}',
    '{"A": NaN}',
    '{"A": "raw\ttab"}',
    '{"A": "prose"} thanks',
    '{"A": "one"}, {"A": "two"}',
    '{"A": "one"}, {"A": "two"}] and more',
    '{"A": "cut"',
    EMOJI * 300,
]

_CSV_FILES = {
    "a_first.csv": [
        CLAIM_HEADER + ",HCPCS_CD",
        make_claim_line(npi=11, submitted="1e2", allowed=" +.5 ", paid="5.")
        + ",ignored",
        make_claim_line(
            npi=12, name='"Ash, ""Al"""', street='5" Back\\ St', zip_code='"00501"'
        )
        + ",",
        make_claim_line(npi=13, name='"NA"', city=" NA") + ',""',
        make_claim_line(npi=None) + ",x",
        "",
        " ",
        make_claim_line(name='"open') + ",x",
        make_claim_line(name='"closed"late') + ",x",
        make_claim_line(),
        *(
            make_claim_line(npi=invalid) + ",x"
            for invalid in ("1.0", 2**63, "\N{ARABIC-INDIC DIGIT ONE}", " ", "1\t")
        ),
        *(
            make_claim_line(paid=invalid) + ",x"
            for invalid in ("Infinity", "1d", "0x1p3", ".", '"1,204.50"', "$5")
        ),
        CLAIM_HEADER + ",HCPCS_CD",
    ],
    "header_only.csv": [CLAIM_HEADER],
    "broken_header.csv": ['"' + CLAIM_HEADER, make_claim_line()],
    "empty_header.csv": ["", CLAIM_HEADER, make_claim_line()],
    "z_last.csv": [
        CLAIM_HEADER,
        *[make_claim_line(npi=11, street="2 Moved St")] * 2,
        make_claim_line(npi=14, paid=None),
    ],
}

EDGE_CASE_ROWS = {
    "claims": [
        *(
            make_claim(next(_ids), npi=i, street=f"{i} Zip St", zip_code=zip_code)
            for i, zip_code in enumerate(ZIPS)
        ),
        *(make_claim(next(_ids), street=street) for street in STREETS),
        *(make_claim(next(_ids), code=code) for code in CODES),
        *(
            make_claim(next(_ids), npi, street="3 Far St", zip_code=z)
            for npi in (-5, 21, 22)
            for z in ("EAST1", "WEST1")
        ),
        *(
            make_claim(next(_ids), npi=31, paid=paid)
            for paid in (0.0, -0.0, math.nan, math.nan, None, 1e12, -7.0)
        ),
        make_claim(next(_ids), npi=11, street="2 Left St"),
        make_claim(next(_ids), npi=14, street="4 Gone St"),
        make_claim(next(_ids), npi=32, services=0.0, city="", state="", code="X2"),
        (next(_ids), *[None] * 13),
    ],
    "claim_csv_lines": [
        (next(_ids), name, line)
        for name, lines in reversed(_CSV_FILES.items())
        for line in lines
    ],
    "price_requests": [
        *[(next(_ids), datetime(2025, 3, 9, 2, 30), 1, "10001", "X1")] * 3,
        (next(_ids), datetime(2025, 3, 9, 2, 30), 1, "EAST1", "X1"),
        (next(_ids), datetime(2025, 3, 9, 3), 1, None, "X1"),
        (next(_ids), datetime(2025, 3, 9, 3), 2, "10001", None),
        *(
            (next(_ids), datetime(2025, 3, 4), None, zip_code, " x1\t")
            for zip_code in ZIPS
        ),
        *((next(_ids), datetime(2025, 3, 4), 3, "10001", code) for code in CODES),
    ],
    "provider_addresses": [
        (next(_ids), None, None, None, None, None),
        (next(_ids), 1, "", "", "", ""),
        (next(_ids), 2, " ", None, "", "10001"),
        (next(_ids), 3, " ", None, "", "10001"),
        (next(_ids), 4, None, None, None, "EAST1"),
        (next(_ids), None, None, None, None, "WEST1"),
        (next(_ids), 5, None, None, None, "NOWHERE"),
        (next(_ids), 5, "1 Elm St", None, None, "NOWHERE"),
        (next(_ids), 6, "1 Elm St", "Ayr", "QB", "10001"),
    ],
    "gazetteer": [
        ("", 1.0, 1.0),
        ("10001", -0.01, -0.01),
        ("1 Elm St, Ayr, QB, 10001", 10.0, None),
        ("NOWHERE", 91.0, 0.0),
        ("EAST1", 0.0, 180.0),
        ("WEST1", 0.0, -179.995),
    ],
    "code_lines": [
        (next(_ids), line)
        for line in (
            "",
            "heading",
            "\t",
            "X1\t",
            "X2\t  sgl  SGL sgl, ",
            f'{EMOJI}\t"b/s." {KELVIN_SIGN}g Kg\tmore\t',
        )
    ],
    "description_replies": [
        (next(_ids), ["A", "A", None, "D", "X1"], reply) for reply in REPLIES
    ],
    "code_list": [(next(_ids), "", f"{KELVIN_SIGN}g, single STAGE stage")],
    "code_catalog": [
        (next(_ids), "A", None, None),
        (next(_ids), "X1", " ", "short"),
        (next(_ids), "X1", None, ""),
    ],
    "abbreviations": [
        (next(_ids), "kg", "kilogram"),
        (next(_ids), "Kg", ""),
        (next(_ids), "kg", None),
    ],
}
