-- uses: accuracy, roc_auc
SELECT model_name, outcomes, a.accuracy, r.roc_auc,
    printf('%.4f', round(a.accuracy, 4)) AS accuracy_text,
    printf('%.4f', round(r.roc_auc, 4)) AS roc_auc_text
FROM accuracy AS a JOIN roc_auc AS r USING (model_name)
