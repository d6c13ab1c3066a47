-- uses: train_payments
WITH folded AS (SELECT *, ((payment_id % 5 + 5) % 5)::INT AS fold FROM train_payments)
SELECT payment_id, fold,
       (coalesce(sum(fraude) OVER same_product, 0) + 10 * avg(fraude) OVER other_folds)
           / (count(*) OVER same_product + 10) AS j_encoded
FROM folded
WINDOW other_folds AS (ORDER BY fold RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE GROUP),
       same_product AS (PARTITION BY j ORDER BY fold
                        RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE GROUP)
