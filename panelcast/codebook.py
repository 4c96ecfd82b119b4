"""Code lists and labels agreed with the data vendors and the client.

Values that change from quarter to quarter are only defaults; see `study.Codes`.
"""

# Placeholders in location lists, resolved to the locations configured in the study.
CAPITAL_TOKEN = "<capital>"
STOPPED_PROVINCE_TOKEN = "<stopped province>"

NATIONAL = "National"
CENTRE_CHANNEL = "CHC"
STATION_CHANNEL = "CHS"
QUARTERLY = "QTR"
ROLLING_YEAR = "MAT"

# ---- Feeds

# The feed without districts, and the feeds that include service stations.
CITY_FEED = "city"
STATION_FEEDS = ("main", "venous")
STATION_NAME_MARKER = "服务站"

# Deduplication key columns per feed, in addition to the sale columns. The vendor of the "named"
# feed sometimes resends a row with a different price, so its key excludes the price.
DEDUPE_COLUMNS = {"named": (), "city": ("price",), "station": ("price",)}

# Place name suffixes, and the placeholder that feeds use for the capital's city name.
PROVINCE_SUFFIX = "省"
CITY_SUFFIX = "市"
CAPITAL_PLACEHOLDER = "市辖区"

# The coded feed's sentinel for an unknown facility, and retired code -> replacement code.
UNKNOWN_FACILITY = "#N/A"
RETIRED_FACILITIES = {
    "X0000011": "F0000011",
    "X0000012": "F0000012",
    "X0000013": "F0000013",
    "X0000014": "F0000014",
    "X0000015": "F0000015",
}

# ---- Packs

# Marker for withdrawn IDs in the pack master.
DISABLED_MARKER = "禁用"

# Renumbered products: old -> new product ID (the first five digits of a pack ID).
PRODUCT_ID_REMAP = {"47775": "58906", "06470": "64895"}

# Fixes for vendor miscoding: (pack ID, cities or None for any, correct pack ID). First match wins.
PACK_RECODE_RULES = (
    ("0060212", (CAPITAL_TOKEN, "樾宁"), "0060206"),
    ("0243304", (CAPITAL_TOKEN,), "0243302"),
    ("0243306", None, "0243304"),
    ("1065108", (CAPITAL_TOKEN,), "1065106"),
    ("1065108", None, "1065102"),
    ("3145210", (CAPITAL_TOKEN,), "3145208"),
)

# ---- Markets and classes

HYPERTENSION = "HTN"
HEART_DISEASE = "IHD"
DIABETES = "Diabetes"
DIABETES_ALIAS = "OAD"
VENOUS = "Venous Disease"

# Insulins are excluded from all markets; herbal products are included only if approved by name.
EXCLUDED_CLASSES = ("A10C", "A10D")
HERBAL_CLASS = "V03B"

# This molecule has its own therapy class and was procured separately for each route.
FOCUS_MOLECULE = "TAVOMEZINE"

# Second-level therapy class: market -> label -> ATC3 codes.
CLASS2_BY_ATC3 = {
    HYPERTENSION: {
        "RAASi Plain": ("C09A", "C09C"),
        "RAASi FDC": ("C09B", "C09D"),
        "ANTI-HTN": ("C02A", "C02B", "C02C"),
        "DIURETICS": ("C03A",),
        "BB": ("C07A",),
        "CCB": ("C08A", "C08B"),
    },
    DIABETES: {
        "SULPHONYLUREA": ("A10H",),
        "BIGUANIDE": ("A10J",),
        "GLITAZONE": ("A10K",),
        "AG Is": ("A10L",),
        "METAGLINIDE": ("A10M",),
        "DPP-IV": ("A10N",),
        "SGLT2": ("A10P",),
        "GLP-1": ("A10S",),
        "OTHERS": ("A10X",),
    },
    HEART_DISEASE: {
        "BB": ("C07A",),
        "CCB": ("C08A", "C08B"),
        "NITRITES": ("C01E",),
    },
    VENOUS: {
        "HD Topical": ("C05A",),
        "CVD Topical": ("C05B",),
        "VAD Oral": ("C05C",),
    },
}
# The class split by molecule: (market, ATC3, focus molecule label, label for other molecules).
CLASS2_BY_MOLECULE = (HEART_DISEASE, "C01D", "TMZ", "OTHERS")
# The class that spans a whole ATC2 group: (market, ATC2, label).
CLASS2_BY_ATC2 = (VENOUS, "V03", "TCM")

# Third-level therapy class, in any market: label -> ATC codes. ATC3 takes precedence over ATC4.
CLASS3_BY_ATC3 = {"ACEi PLAIN": ("C09A",), "ARB PLAIN": ("C09C",)}
CLASS3_BY_ATC4 = {"A+C FDC": ("C09B3", "C09D3"), "A+D FDC": ("C09B1", "C09D1")}

# Sales allocation for classes shared by two markets: ATC2 group -> market -> share.
MARKET_SPLIT = {
    "C07": {HYPERTENSION: 0.75, HEART_DISEASE: 0.25},
    "C08": {HYPERTENSION: 0.9, HEART_DISEASE: 0.1},
}

# Manufacturer labels for reports: (local, imported or joint venture).
LOCAL_MANUFACTURER_CODE = "L"
ORIGIN_LABELS = ("仿制", "原研")
MANUFACTURER_LABELS = ("Local", "MNC")

# Route of administration: drug type -> route -> dosage forms.
WESTERN = "西药"
HERBAL = "中药"
FORM_ROUTES = {
    WESTERN: {
        "口服": ("CAP", "SOL UNIT DOS", "TAB", "TAB FLM CTD", "TAB SC"),
        "外用": ("CRM", "GEL", "OINT RECTAL", "SUPPOS"),
        "注射": ("AMP", "INF VIAL DRY", "INFUSION", "VIAL DRY"),
    },
    HERBAL: {
        "口服": ("CAP", "GRAN U/DOSE", "PILL", "TAB FLM CTD", "TAB SC"),
        "外用": ("AEROSOL", "LIQ", "LOT", "OINT", "OINT U/DOSE", "SUPPOS"),
    },
}

# ---- Cities

# Default tiers for cities listed with a blank tier and for unlisted cities.
BLANK_TIER = 5.0
UNLISTED_TIER = 1.0

# ---- Central procurement

AWARDED_LABEL = "中标产品"
PROCURED_LABEL = "4+7分子"

# Province -> reported city that its awards apply to.
AWARD_CITIES = {
    CAPITAL_TOKEN: CAPITAL_TOKEN,
    STOPPED_PROVINCE_TOKEN: STOPPED_PROVINCE_TOKEN,
    "霁川": "霁州",
    "樾原": "樾宁",
}

# Award sheet -> tender name. At the national level, the second sheet only extends the first.
TENDER_LABELS = {"1": "4+7", "2": "扩围", "3": "第二批", "4": "第三批"}
NATIONAL_TENDER_LABELS = {"2": "4+7"}
# Overrides for molecules whose tender depends on the route: molecule -> route -> tender.
TENDERS_BY_ROUTE = {FOCUS_MOLECULE: {"口服固体长效": "第二批", "口服固体": "第三批"}}

# ---- Client delivery format

# Injectables are excluded from deliveries, except for one class.
INJECTABLE_ROUTE = "注射用药"
DELIVERED_INJECTABLE_CLASS = "A10S"

# A firm code that the client spells differently: (internal code, client code).
FIRM_CODE_FIX = ("J1J", "JJJ")

# The client's names for therapy classes.
DIABETES_CATEGORY = "OAD&GLP-1"
CATEGORY1_LABELS = {
    "ANTI-HTN": "Others",
    "DIURETICS": "DU",
    "RAASi Plain": "RAASi PLAIN",
    "NITRITES": "LAN",
}
CATEGORY2_LABELS = {
    "A+C FDC": "A+C",
    "A+D FDC": "A+D",
    "ACEi PLAIN": "ACEI",
    "ARB PLAIN": "ARB",
    "AG Is": "AGI",
    "BIGUANIDE": "MET",
    "DPP-IV": "DPP-4",
    "GLITAZONE": "TZD",
    "METAGLINIDE": "GLINIDE",
    "SULPHONYLUREA": "SU",
}
# category2 in the venous market, by therapy class and route.
VENOUS_CATEGORY2 = {"TCM": {"口服固体": "TCM Oral", "外用制剂": "TCM Topical"}}
# Markets in which a blank category2 falls back to category1.
CATEGORY_FILL_MARKETS = (HYPERTENSION, VENOUS)

# The columns of a full delivery, in order, with the headers that the client expects.
DELIVERY_HEADERS = {
    "channel": "Channel",
    "city_en": "City_EN",
    "city": "City",
    "period_type": "Period Type",
    "report_year": "Year",
    "report_quarter": "Quarter",
    "period_label": "Date",
    "atc3": "ATCIII Code",
    "atc4": "ATCIV Code",
    "market": "MKT",
    "category1": "Category I",
    "category2": "Category II",
    "molecule": "Molecule composition Name",
    "brand": "Product Name",
    "product": "Product",
    "product_cn": "Prod_CN_Name",
    "packid": "Pack Code",
    "pack_desc": "Pack Description",
    "pack_form": "Pack Form",
    "strength": "Pack Strength",
    "pack_size": "Pack Size",
    "route": "NFCI Description",
    "corp": "Corporation Description",
    "corp_cn": "Corporation_CN",
    "maker_type": "Manufacture Type",
    "round_label": "VBP",
    "awarded": "是否是中标品种",
    "origin": "是否是原研",
    "value_lc": "Value LC",
    "units": "Units",
    "counting_units": "Counting Units",
    "amount_raw": "Value LC_Raw",
    "units_raw": "Units_Raw",
    "dosage_units_raw": "Counting Units_Raw",
}
