-- uses: accuracy_and_auc
SELECT model_name, accuracy_text, roc_auc_text FROM accuracy_and_auc
