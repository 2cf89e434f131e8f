"""DuckDB SQL equivalents of the readmission queries."""

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

PARSED_RECORDS = f"""
SELECT *, CASE WHEN regexp_full_match(age_text, {NUMBER_PATTERN}) THEN try_cast(age_text AS DOUBLE) END AS years,
       CASE WHEN regexp_full_match(bmi_text, {NUMBER_PATTERN}) THEN try_cast(bmi_text AS DOUBLE) END AS mass,
       if(isnan(blood_pressure), NULL, blood_pressure) AS pressure
FROM (SELECT *, trim(age, ' ') AS age_text, trim(replace(bmi, ' kg/m2', ''), ' ') AS bmi_text FROM hospital_records)
"""

RECORD_AUDIT = f"""
SELECT unnest(['n_rows', 'age_missing', 'bmi_missing', 'gender_missing', 'age_unreadable', 'age_min', 'age_max',
               'pressure_zero']) AS check_name,
       '' AS item,
       unnest([count(*), count(*) - count(nullif(age, '')), count(*) - count(nullif(bmi, '')),
               count(*) - count(nullif(gender, '')), count(nullif(age, '')) - count(years), min(years), max(years),
               count(*) FILTER (pressure = 0)]) AS amount
FROM ({PARSED_RECORDS})
UNION ALL
SELECT 'gender_value', gender, count(*) FROM hospital_records WHERE gender <> '' GROUP BY gender
UNION ALL
SELECT 'readmitted_share', readmitted::VARCHAR, count(*) / (SELECT count(readmitted) FROM hospital_records)
FROM hospital_records WHERE readmitted IS NOT NULL GROUP BY readmitted
"""

CLEAN_RECORDS = f"""
WITH filled AS (
    SELECT *, coalesce(years, median(years) OVER ()) AS a, coalesce(mass, median(mass) OVER ()) AS b,
           coalesce(nullif(pressure, 0), median(pressure) OVER ()) AS p
    FROM ({PARSED_RECORDS})
)
SELECT patient_id, CASE WHEN a < 0 THEN 0 WHEN a > 110 THEN 110 ELSE a END AS age,
       CASE WHEN b < 10 THEN 10 WHEN b > 60 THEN 60 ELSE b END AS bmi,
       CASE WHEN upper(gender) IN ('MALE', 'M') THEN 'Male' WHEN upper(gender) IN ('FEMALE', 'F') THEN 'Female'
            ELSE 'Unknown' END AS gender,
       p AS blood_pressure, cholesterol, followup_charge, readmitted
FROM filled
"""

PATIENT_INPUTS = f"""
SELECT patient_id, readmitted,
       [age, bmi, CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 ELSE 0.5 END, blood_pressure, cholesterol] AS x
FROM ({CLEAN_RECORDS})
WHERE NOT isnan(age + bmi + blood_pressure + cholesterol)
"""

Z_SCORES = ", ".join(
    f"(x[{index}] - avg(x[{index}]) FILTER (trains) OVER ()) "
    f"/ coalesce(nullif(stddev_pop(x[{index}]) FILTER (trains) OVER (), 0), 1) AS z_{name}"
    for index, name in enumerate(
        ("age", "bmi", "gender", "blood_pressure", "cholesterol"), start=1
    )
)

READMISSION_FEATURES = f"""
SELECT patient_id, if(trains, 'train', 'test') AS split_name, readmitted, {Z_SCORES}
FROM (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || patient_id)) > ceil(count(*) OVER () / 5) AS trains
    FROM ({PATIENT_INPUTS}) WHERE readmitted IN (0, 1)
)
"""

# Applies a dense layer with weights {0} and biases {1} to the input vector x.
DENSE_LAYER = """
list_transform({1}, lambda bias, unit: bias + list_dot_product({0}[(unit - 1) * len(x) + 1:unit * len(x)], x))
"""

MLP_SCORE = f"""
WITH net AS (
    SELECT map(list(tensor_name), list(weights::DOUBLE[])) AS t FROM model_weights WHERE model_name = 'readmission_net'
),
scaled AS (
    SELECT patient_id, t, list_transform(x, lambda v, i: (v - t['input_mean'][i]) / t['input_scale'][i]) AS x
    FROM (SELECT *, (SELECT t FROM net) AS t FROM ({PATIENT_INPUTS}))
),
first_layer AS (
    SELECT patient_id, t,
           list_transform({DENSE_LAYER.format("t['dense1_weight']", "t['dense1_bias']")}, lambda v: greatest(v, 0)) AS x
    FROM scaled
),
second_layer AS (
    SELECT patient_id, t,
           list_transform({DENSE_LAYER.format("t['dense2_weight']", "t['dense2_bias']")}, lambda v: greatest(v, 0)) AS x
    FROM first_layer
),
risks AS (
    SELECT patient_id, 1 / (1 + exp(-{DENSE_LAYER.format("t['dense3_weight']", "t['dense3_bias']")}[1])) AS risk
    FROM second_layer
)
SELECT patient_id, risk, (risk > 0.5)::INT AS predicted FROM hospital_records LEFT JOIN risks USING (patient_id)
"""
