-- Facts with the charge repeated in the column of their smoker cohort.
SELECT *,
    CASE WHEN smoker = 'yes' THEN annual_charge END AS smoker_charge,
    CASE WHEN smoker = 'no' THEN annual_charge END AS non_smoker_charge
FROM $labelled_facts
