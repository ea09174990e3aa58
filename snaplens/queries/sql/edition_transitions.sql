SELECT * EXCLUDE (state) FROM transitions WHERE state = 'loaded'
