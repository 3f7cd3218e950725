-- The product of all written counts as a sign and a logarithm.
-- uses: written_counts
SELECT count(amount) AS factors, coalesce(product(sign(amount)), 1)::INTEGER AS product_sign,
    CASE WHEN product_sign <> 0 THEN coalesce(fsum(log10(abs(nullif(amount, 0)))), 0) END AS log10_magnitude
FROM written_counts
