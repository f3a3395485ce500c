-- uses: align_features_labels
SELECT * FROM align_features_labels WHERE COLUMNS(*) IS NOT NULL
