SELECT * EXCLUDE (dataset) FROM chart_boxes WHERE dataset = 'card'
