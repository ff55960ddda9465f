"""Values of the used-car marketplace preset.

Operators take these as parameters; this module holds the defaults the
site and the price model use.
"""

# Hanoi districts in match priority order: the first one named in an
# address (case-insensitive substring) is the listing's district.
HANOI_DISTRICTS = (
    "Hoàng Mai", "Đông Anh", "Hà Đông", "Đống Đa", "Sóc Sơn", "Chương Mỹ",
    "Long Biên", "Ba Vì", "Hai Bà Trưng", "Cầu Giấy", "Bắc Từ Liêm",
    "Thanh Xuân", "Gia Lâm", "Thanh Trì", "Nam Từ Liêm", "Thường Tín",
    "Hoài Đức", "Mê Linh", "Phú Xuyên", "Thanh Oai", "Ba Đình", "Thạch Thất",
    "Ứng Hòa", "Mỹ Đức", "Quốc Oai", "Phúc Thọ", "Đan Phượng", "Tây Hồ",
    "Sơn Tây", "Hoàn Kiếm",
)

# Detail-page spec labels (as shown, without the colon) and the listing
# column each fills, in the page's order.
SPEC_LABELS = (
    ("Năm sản xuất", "year"),
    ("Tình trạng", "status"),
    ("Số Km đã đi", "kilometers"),
    ("Xuất xứ", "origin"),
    ("Kiểu dáng", "type_car"),
    ("Hộp số", "gear"),
    ("Động cơ", "engine"),
    ("Màu ngoại thất", "color"),
    ("Màu nội thất", "interior_color"),
    ("Số chỗ ngồi", "seats"),
    ("Số cửa", "doors"),
    ("Dẫn động", "transmission"),
)

# Spec columns whose values are read as whole numbers.
INT_SPEC_COLUMNS = ("year", "seats", "doors")

# Text that starts the seller address in a detail page's contact block.
ADDRESS_MARKER = "Địa chỉ:"

# Site layout: base URL of the marketplace and the search-page marker.
SITE_BASE_URL = "https://otocu.example.test"
PAGE_MARKER = "/page,"

# Day-first pattern of the publish date shown on listings.
PUBLISHED_DATE_FORMAT = "d/MM/yyyy"

# The site's placeholder for a missing value.
SENTINEL = "-"

# Zero seat or door counts mean "not given"; the model uses this default.
ZERO_COUNT_DEFAULT = 4

# Bounds of listings the price model trains on: price < 1e11 VND,
# kilometers < 500,000, year >= 2010 and seats <= 7.
MAX_PRICE = 100_000_000_000
MAX_KILOMETERS = 500_000
MIN_YEAR = 2010
MAX_SEATS = 7

# Seeded hash split: seed 38, 80 of 100 buckets go to train.
SPLIT_SEED = 38
TRAIN_SHARE = 80

# Warehouse columns that never feed the model (the id stays as row key).
NON_FEATURE_COLUMNS = (
    "href", "status", "address", "published_date", "updated_at",
    "deleted_at", "district",
)

# Counts encoded as categories rather than scaled.
COUNT_CATEGORY_COLUMNS = ("seats", "doors")

# A text column is a category when it has at most this many distinct
# values in the training rows, NULL counting as one.
MAX_CATEGORY_CARDINALITY = 30

# The category columns the price model encodes with this data's roles.
CATEGORY_COLUMNS = ("brand", "origin", "type_car", "gear", "color", "seats", "doors", "transmission")

# Numeric feature columns and the full numeric block after power features.
NUMERIC_COLUMNS = ("year", "kilometers")
SCALED_COLUMNS = ("year", "kilometers", "kilometers_exp_2", "year_exp_2", "kilometers_exp_3", "year_exp_3")

# Constant that fills missing category values at fit and at scoring.
UNKNOWN_CATEGORY = "Unknown"

# Numeric columns that get power features, and the powers added.
POWER_COLUMNS = ("kilometers", "year")
POWER_DEGREES = (2, 3)

# Registered model family of the price models.
MODEL_FAMILY = "listing-price"

# Evaluation metrics, in logging order, and the prefix of their logged names.
METRIC_NAMES = (
    "rmse", "mae", "r2", "mse", "mape",
    "accuracy_within_5_percent", "accuracy_within_10_percent",
)
METRIC_PREFIX = "eval_"

# Registry aliases.
PRODUCTION = "Production"
STAGING = "Staging"
