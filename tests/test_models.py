import random

from pyspark.sql import functions as F

from shredline.plans.models import dispute_features, dispute_pipeline, held_out


def test_dispute_model_beats_base_rate_on_held_out_rows(spark):
    random.seed(11)
    rows = []
    # made-up charges for the test: high risk scores on one card network mostly end disputed
    for i in range(1500):
        brand = random.choice(["visa", "mastercard", "amex"])
        score = random.randint(0, 99)
        disputed = (score > 80 and brand == "amex") or random.random() < 0.02
        rows.append((f"ch_{i}", 1000 + i, score, brand, "credit", "US", "US", "normal", "authorized", "usd",
                     True, False, "name", disputed))
    schema = ("id string, amount bigint, outcome_risk_score bigint, payment_method_details_card_brand string, "
              "payment_method_details_card_funding string, payment_method_details_card_country string, "
              "billing_details_country string, outcome_risk_level string, outcome_type string, currency string, "
              "captured boolean, refunded boolean, billing_details_name string, disputed boolean")
    data = held_out(dispute_features(spark.createDataFrame(rows, schema)))
    model = dispute_pipeline().fit(data.where("split = 'train'"))
    test = model.transform(data.where("split = 'test'"))
    acc = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    base = test.select(F.avg(F.col("label"))).first()[0]
    assert test.count() > 200
    assert acc > max(base, 1 - base) + 0.02
