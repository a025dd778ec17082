SELECT smoker, count(*) AS facts, avg(annual_charge) AS avg_charge FROM $labelled_facts GROUP BY smoker
