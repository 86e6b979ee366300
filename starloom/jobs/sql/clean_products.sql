-- Stated with the exact lower median, which the sketch returns for a catalogue of a few thousand.
SELECT
    product_id,
    product_category_name,
    coalesce(COLUMNS('_(g|cm)$'), quantile_disc(COLUMNS('_(g|cm)$'), 0.5) OVER ())
FROM typed_products
