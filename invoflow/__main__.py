from invoflow.cli import main

main()
