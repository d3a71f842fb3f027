SELECT * EXCLUDE (model) FROM saved_model_scores WHERE model = 'ecommerce'
