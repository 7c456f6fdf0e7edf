-- uses: score_price_models
SELECT *, predicted - actual AS error FROM score_price_models
