SELECT * EXCLUDE (model, class) FROM saved_model_scores WHERE model = 'card'
