"""Dataset specifications used by the bundled jobs."""

from petalworks.spec import DatasetSpec

# Column names and class codes of the published flower tables.
FLOWERS = DatasetSpec(
    name="iris",
    measures=("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"),
    code="target",
    label="species",
    classes={0: "setosa", 1: "versicolor", 2: "virginica"},
    products={
        "sepal_area_cm2": ("sepal_length_cm", "sepal_width_cm"),
        "petal_area_cm2": ("petal_length_cm", "petal_width_cm"),
    },
    ratios={
        "sepal_petal_length_ratio": ("sepal_length_cm", "petal_length_cm"),
        "sepal_petal_width_ratio": ("sepal_width_cm", "petal_width_cm"),
    },
    interactions={
        "sepal_length_x_petal_length": ("sepal_length_cm", "petal_length_cm"),
        "sepal_width_x_petal_width": ("sepal_width_cm", "petal_width_cm"),
    },
    totals={"total_area_cm2": ("sepal_area_cm2", "petal_area_cm2")},
    unit_suffix="_cm",
)

# Order line items, labelled by return flag.
LINE_ITEMS = DatasetSpec(
    name="lineitem",
    measures=("price", "discount", "quantity", "tax"),
    code="code",
    label="label",
    classes={0: "A", 1: "N", 2: "R"},
    products={
        "price_x_discount": ("price", "discount"),
        "quantity_x_tax": ("quantity", "tax"),
    },
    ratios={
        "price_per_quantity": ("price", "quantity"),
        "discount_per_tax": ("discount", "tax"),
    },
    interactions={
        "price_x_quantity": ("price", "quantity"),
        "discount_x_tax": ("discount", "tax"),
    },
    totals={"total": ("price_x_discount", "quantity_x_tax")},
)
