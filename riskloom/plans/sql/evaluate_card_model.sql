SELECT * EXCLUDE (model) FROM saved_model_measures WHERE model = 'card'
